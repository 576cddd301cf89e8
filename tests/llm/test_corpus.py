"""Test filtering and packing on a skewed corpus where most rows are duplicates with a null id."""

import pytest
from pyspark.sql import functions as F

from eventmere.llm.corpus import drop_rows, row_key
from eventmere.llm.near_duplicates import drop_near_duplicates
from eventmere.llm.packing import pack_lengths
from tests.llm.samples import with_clashing_columns
from tests.support import collect_multiset, collect_tuples

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def crowded(spark):
    doc_id = F.when(F.col("id") % 10 == 0, F.col("id"))
    text = F.coalesce(F.sha2(doc_id.cast("string"), 256), F.lit("the same words"))
    df = spark.range(0, 8_000, 1, 4).select(doc_id.alias("doc_id"), text.alias("text"))
    return with_clashing_columns(df)


def test_drop_rows_avoids_partition_skew_on_hot_key(crowded):
    key = row_key("text")
    filtered_df = drop_rows(
        crowded, crowded.where("doc_id < 4000").select(key.alias("key")), key
    )
    assert collect_multiset(filtered_df) == collect_multiset(
        crowded.where("doc_id IS NULL OR doc_id >= 4000")
    )
    assert (
        max(
            row_count
            for _, row_count in collect_tuples(
                filtered_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 2_000
    )


def test_drop_rows_removes_all_rows_with_rejected_key(crowded):
    key = row_key("text")
    filtered_df = drop_rows(
        crowded, crowded.where("doc_id IS NULL").select(key.alias("key")), key
    )
    assert collect_multiset(filtered_df) == collect_multiset(
        crowded.where("doc_id IS NOT NULL")
    )


def test_deduplication_keeps_one_copy_of_identical_rows(crowded):
    assert collect_multiset(drop_near_duplicates(crowded)) == collect_multiset(
        set(collect_tuples(crowded))
    )


def test_packing_assigns_unique_slots_to_duplicate_rows(crowded):
    packed_df = pack_lengths(
        crowded.withColumn("n_tokens", F.lit(8)), max_length=8, batch_tokens=80
    )
    assert collect_multiset(packed_df.select("batch_id", "slot")) == collect_multiset(
        divmod(n, 10) for n in range(8_000)
    )
