"""Create and populate the ``events`` schema by running SQL step files in order."""

import uuid
from collections.abc import Mapping
from pathlib import Path

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.values import sum_money
from eventmere.results import JobResult, finish_job, log
from eventmere.sources import files, jdbc
from eventmere.sources.catalog import temporary_views
from eventmere.sources.locations import dataset_path, read_dataset
from eventmere.sources.scratch import materialize, new_scratch_path

STEPS_DIR = f"file:{Path(__file__).parent / 'steps'}"


class StepError(RuntimeError):
    """Raised when a step fails. Earlier steps are not rolled back, and later steps are not run."""

    def __init__(self, step: str) -> None:
        super().__init__(f"The step {step} failed")
        self.step = step


def run_steps(
    spark: SparkSession, steps_dir: str, pattern: str, parameters: Mapping[str, str]
) -> list[str]:
    """Run the files that match ``pattern`` in name order, and return their names.

    Each file is a Spark SQL script of semicolon-separated statements, which may use the named
    ``parameters``. The first error stops the run.
    """
    files.require_exists(spark, f"{steps_dir}/{pattern}", "SQL step")
    completed_steps = []
    for path in files.glob_paths(spark, f"{steps_dir}/{pattern}"):
        step = path.rpartition("/")[2]
        try:
            _run_script(spark, files.read_text(spark, path), dict(parameters))
        except Exception as error:
            raise StepError(step) from error
        log.info("Ran the step %s", step)
        completed_steps.append(step)
    return completed_steps


def load_database(
    spark: SparkSession,
    signups_source: str,
    purchases_source: str,
    target: str,
    steps_dir: str = STEPS_DIR,
    pattern: str = "*.sql",
) -> JobResult:
    """Load ``events.signups`` and ``events.purchases`` below ``target``; return control totals.

    The steps read the views ``signups_input`` and ``purchases_input``, and get the parameters
    ``:target`` and ``:run_folder``, a folder that is new in every run. The totals are measured on
    the loaded tables, by name.
    """
    target = files.qualify_path(spark, target)
    input_views = {
        "signups_input": read_dataset(spark, signups_source, "signups"),
        "purchases_input": read_dataset(spark, purchases_source, "purchases"),
    }
    parameters = {"target": target, "run_folder": f"{target}/load-{uuid.uuid4().hex}"}
    with temporary_views(spark, input_views):
        completed_steps = run_steps(spark, steps_dir, pattern, parameters)

    totals_df = _compute_control_totals(
        spark, "signups", F.lit(None).cast("double")
    ).union(_compute_control_totals(spark, "purchases", sum_money("amount")))
    result_df = materialize(totals_df)
    row_counts = dict(result_df.select("table_name", "row_count").collect())
    return finish_job("load_database", result_df, steps=completed_steps, **row_counts)


def load_remote_table(spark: SparkSession, source: str, target: str) -> JobResult:
    """Create the table ``target``, given as ``jdbc:<url>#<table>``, from the rows at ``source``.

    Each task inserts in a transaction of its own, so the row counts are compared afterwards.
    """
    source_df = read_dataset(spark, source)
    jdbc.create_jdbc_table(source_df, target)
    loaded_df = read_dataset(spark, target)
    expected_count = source_df.count()
    actual_count = loaded_df.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"The new table holds {actual_count} rows instead of {expected_count}"
        )
    return finish_job("load_remote_table", loaded_df, rows=actual_count)


def _run_script(spark: SparkSession, script: str, parameters: dict[str, str]) -> None:
    """Run a SQL script, retrying with a trailing ``;`` on a parse error.

    The whole script is parsed before it runs, so one missing its final ``;`` is safe to retry.
    """
    try:
        spark.sql(f"BEGIN\n{script}\nEND", parameters)
    except ParseException:
        spark.sql(f"BEGIN\n{script}\n;END", parameters)


def _compute_control_totals(
    spark: SparkSession, table_name: str, total_amount: Column
) -> DataFrame:
    return spark.table(f"events.{table_name}").agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        total_amount.alias("total_amount"),
    )


def database_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both tables twice, and return control totals that show the load is idempotent."""
    sources = dataset_path(data_dir, "signups"), dataset_path(data_dir, "purchases")
    target = new_scratch_path(spark)
    load_database(spark, *sources, target)
    return load_database(spark, *sources, target).rows
