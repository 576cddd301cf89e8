"""Read CSV files with delimiter and schema inference."""

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmere.functions.delimited import DELIMITERS
from eventmere.sources.catalog import quoted
from eventmere.sources.lines import is_text_source
from eventmere.sources.locations import resolve_data_paths

_QUOTED_TEXT_PATTERN = re.compile(r'"[^"]*(?:"|\Z)')
_GLOB_CHARACTER_PATTERN = r"[\\{}\[\]*?]"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"


def read_inferred_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files, detecting each file's delimiter and header and inferring types from all rows.

    Files with the same layout are read together, and the results are unioned by column name. A
    file's delimiter is the most frequent one in its header, ignoring quoted text. Only files with
    a quoted line break are unsplittable and read by a single task.
    """
    if not is_text_source(spark, location):
        raise ValueError(f"{location} holds Parquet, not CSV")
    layout_dfs = [
        spark.read.csv(
            paths,
            sep=_infer_delimiter(header),
            header=True,
            escape='"',
            multiLine=multi_line,
        )
        for (header, multi_line), paths in _group_files_by_layout(
            spark, location
        ).items()
    ]
    if not layout_dfs:
        raise ValueError(f"{location} holds no CSV header")
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layout_dfs)
    candidates = {name: _candidate_casts(F.col(quoted(name))) for name in df.columns}
    cast_counts = df.select(
        *(F.array(*map(F.count, casts)) for casts in candidates.values())
    ).first()
    # Pick the first type that parses every non-null value. All-null columns remain strings.
    indices = [counts.index(counts[-1]) if counts[-1] else -1 for counts in cast_counts]
    return df.select(
        *(candidates[name][i].alias(name) for name, i in zip(candidates, indices))
    )


def _group_files_by_layout(
    spark: SparkSession, location: str
) -> dict[tuple[str, bool], list[str]]:
    """Group file paths by header line and by whether any line has unbalanced quotes."""
    line = F.col("value")
    lines_df = spark.read.text(
        resolve_data_paths(spark, location), recursiveFileLookup=True
    ).select(
        line,
        "_metadata.file_path",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    file_layouts_df = (
        lines_df.where(line != "")
        .groupBy("file_path")
        .agg(
            F.min_by(line, "place"),
            F.bool_or(F.regexp_count(line, F.lit('"')) % 2 == 1),
        )
        .withColumn(
            "file_path",
            F.regexp_replace(decoded_path, _GLOB_CHARACTER_PATTERN, r"\\$0"),
        )
    )
    paths_by_layout = defaultdict(list)
    for file_path, *layout in sorted(
        file_layouts_df.collect()
    ):  # one row per file, like Spark's listing
        paths_by_layout[tuple(layout)].append(file_path)
    return paths_by_layout


def _infer_delimiter(header: str) -> str:
    return max(DELIMITERS, key=_QUOTED_TEXT_PATTERN.sub("", header).count)


def _candidate_casts(text: Column) -> list[Column]:
    """Cast ``text`` to each candidate type, narrowest first. Timestamps without a zone are UTC."""
    text_with_zone = F.regexp_replace(text, rf"{_TIMESTAMP_PATTERN}\z", "$0Z")
    return [
        F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("bigint")),
        F.when(
            text.rlike(r"\A[+-]?[\d.]+(?:[eE][+-]?\d+)?\z"), text.try_cast("double")
        ),
        F.when(F.lower(text).isin("true", "false"), text.try_cast("boolean")),
        F.when(text.rlike(rf"{_DATE_PATTERN}\z"), text.try_cast("date")),
        F.when(text.rlike(_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp")),
        text,
    ]
