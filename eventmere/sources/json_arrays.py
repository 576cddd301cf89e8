"""Write JSON values as array files that preserve row order when read in file name order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmere.operators.skew import find_skewed_keys

ARRAY_FILE_BYTES = 32 * 2**20

_ROWS_PER_TASK = 2**33


def to_json_array_lines(
    df: DataFrame,
    json_column: str,
    order_by: str,
    total_bytes: int,
    file_bytes: int = ARRAY_FILE_BYTES,
) -> DataFrame:
    """Format rows for the text writer so that each file is one JSON array of about ``file_bytes``.

    A single array can't be written in parallel, so the rows are range-partitioned and each task
    streams its partition as a separate array. Empty input produces one file containing ``[]``.
    """
    df = df.select(order_by, json_column)
    target_file_count = math.ceil(total_bytes / file_bytes)
    ranges = (
        find_skewed_keys(df, [], [order_by], target_file_count)
        if target_file_count > 1
        else None
    )
    if ranges is None:
        file_count = 1
        assigned_df = df.withColumn("file_no", F.lit(1))
    else:
        file_count = ranges.most_cuts + 1
        assigned_df = ranges.with_slice(df, "file_no", [order_by])

    end_markers_df = df.sparkSession.range(1, file_count + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("file_no")
    )
    sorted_df = (
        assigned_df.unionByName(end_markers_df, allowMissingColumns=True)
        .repartitionById(file_count, F.col("file_no") - 1)
        .sortWithinPartitions(F.asc_nulls_last(order_by))
    )
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    prefix = (
        F.when(is_first_row, "[")
        .when(F.col(json_column).isNotNull(), ",")
        .otherwise("")
    )
    return sorted_df.select(
        F.concat(prefix, F.coalesce(json_column, F.lit("]"))).alias("line_text")
    )
