"""Job results: output rows and the metrics that reconcile them with the input."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("eventmere")


@dataclass(frozen=True)
class JobResult:
    """A finished job's output, read lazily from storage, and its report.

    Jobs without a target table have no quarantine, so they return invalid rows in ``rejected``.
    """

    rows: DataFrame
    report: dict[str, Any]
    rejected: DataFrame | None = None


def finish_job(
    job: str, rows: DataFrame, rejected: DataFrame | None = None, /, **report: Any
) -> JobResult:
    """Log a job's report and return it with the output rows as a ``JobResult``."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in report.items())
    )
    return JobResult(rows, report, rejected)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Collect numeric aggregate metrics while ``rows`` are written, avoiding a second pass.

    Call this after the last shuffle before the write, so that retried tasks are counted once and
    adaptive query execution cannot prune the observation along with an empty stage.
    """
    observation = Observation()
    metric_columns = [
        F.coalesce(metric, F.lit(0)).alias(name) for name, metric in metrics.items()
    ]
    return rows.observe(observation, *metric_columns), observation
