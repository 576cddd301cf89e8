"""Top-k and ranking operators that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmere.operators.timeline import Timeline, count_before, last_before


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_col``.

    ``order_by`` sorts ascending, nulls first. Up to the window group limit threshold, Spark pushes
    the limit down before the shuffle. For larger ``k``, skewed keys are sliced instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
    timeline = Timeline.of(
        df.withColumn("_order", F.struct(*order_by)), keys, ["_order"]
    )
    top_df = timeline.annotate(_earlier=count_before()).rows.where(
        F.col("_earlier") < k
    )
    return top_df.select(
        *df.columns, (F.col("_earlier") + 1).cast("int").alias(rank_col)
    )


def rank_descending(
    df: DataFrame, value_col: str, row_id_col: str, rank_col: str
) -> DataFrame:
    """Rank rows by ``value_col`` descending, nulls last, with gaps after ties (SQL ``RANK``).

    Tied rows share the row number of the first of them. The unique column ``row_id_col`` allows
    even a very large group of ties to be split across tasks.
    """
    sortable_df = df.withColumns(
        {"_is_null": F.col(value_col).isNull(), "_negated": -F.col(value_col)}
    )
    row_number = F.col("_earlier") + 1
    is_new_rank = (row_number == 1) | ~F.col(value_col).eqNullSafe(
        F.col("_previous")[value_col]
    )
    timeline = (
        Timeline.of(sortable_df, [], ["_is_null", "_negated", row_id_col])
        .annotate(_earlier=count_before(), _previous=last_before(F.struct(value_col)))
        .annotate(_leader=last_before(F.when(is_new_rank, row_number)))
    )
    rank = F.when(is_new_rank, row_number).otherwise(F.col("_leader"))
    return timeline.rows.select(*df.columns, rank.alias(rank_col))
