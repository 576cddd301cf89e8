"""Cluster near-duplicate documents by shingle SimHash distance, and keep one per cluster.

Fingerprints are deduplicated before pairing, then joined on pigeonhole blocks. Each task verifies
its candidate pairs and emits only a spanning forest of the matches, so the number of edges stays
roughly linear in the size of a cluster.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmere.llm.corpus import row_key, join_results
from eventmere.llm.fingerprints import simhash
from eventmere.llm.hamming import (
    PACK_SIZE,
    BlockTables,
    iter_pairs_within_radius,
    join_on_blocks,
)
from eventmere.operators.components import connected_components
from eventmere.operators.joins import lookup
from eventmere.results import observe_metrics
from eventmere.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_FOREST_EDGES = 2**16
_BYTES_PER_LABEL = 64


def shingle_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's word shingles, or 0 if it has no words.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """

    def hash_shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = text.encode().lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "u8"
        )
        return hashes, np.ones(len(hashes), np.int32)

    return simhash(text, hash_shingles)


def group_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's lowest ID).

    Null and empty texts have fingerprint 0 and are clustered normally. Rows with null IDs are also
    clustered, but ``component_id`` is null only if every ID in the cluster is. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    clustered_df = _assign_representatives(documents_df, shingle_words, max_distance)
    return clustered_df.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` cluster, preserving all columns.

    The row with the lowest ID is kept. Ties are broken by content hash.
    """
    clustered_df = _assign_representatives(documents_df, shingle_words, max_distance)
    flags_df, metrics = observe_metrics(
        clustered_df.groupBy("key", (F.col("key") == F.col("keeper")).alias("stays"))
        .count()
        .where(~F.col("stays") | (F.col("count") > 1))
        .drop("count"),
        repeated=F.count_if("stays"),
    )
    flagged_df = join_results(documents_df, materialize(flags_df), row_key("text"))
    deduped_df = flagged_df.where(F.col("stays").isNull()).select("row")
    if metrics.get["repeated"]:
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduped_df = deduped_df.union(
            flagged_df.where("stays").groupBy("key").agg(min_hash_row).select("row")
        )
    return deduped_df.select("row.*")


def cluster_fingerprints(
    distinct_df: DataFrame,
    max_distance: int,
    scratch: Scratch,
    pack_size: int = PACK_SIZE,
) -> DataFrame:
    """Label each distinct ``fingerprint`` that has a neighbour with its connected ``component``."""
    tables = BlockTables.sized_for(max_distance, distinct_df.count())

    def emit_forest_edges(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.empty((2, 0), np.int64)
        for pair in iter_pairs_within_radius(tiles, tables):
            edges = _build_spanning_forest(
                np.hstack([edges, [side.field(0).to_numpy() for side in pair]])
            )
            if edges.shape[1] > _FOREST_EDGES:
                yield pa.record_batch(list(edges), ["a", "b"])
                edges = edges[:, :0]
        yield pa.record_batch(list(edges), ["a", "b"])

    tiles_df = join_on_blocks(
        distinct_df.select("fingerprint"), tables, scratch, pack_size
    )
    edges_df = tiles_df.mapInArrow(emit_forest_edges, "a bigint, b bigint")
    return connected_components(edges_df, scratch).withColumnRenamed(
        "node", "fingerprint"
    )


def _assign_representatives(
    documents_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and cluster representative's key (``keeper``)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint = shingle_fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        documents_df.select(row_key("text").alias("key"), fingerprint)
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    with Scratch(documents_df.sparkSession) as scratch:
        distinct_df = scratch.keep(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min(sort_key).alias("rank"), F.count("*").alias("n")
            )
        )
        members_df, metrics = observe_metrics(
            distinct_df.join(
                cluster_fingerprints(distinct_df, max_distance, scratch),
                "fingerprint",
                "left",
            )
            .where(F.col("component").isNotNull() | (F.col("n") > 1))
            .withColumn("component", F.coalesce("component", "fingerprint")),
            bytes=F.count("*") * _BYTES_PER_LABEL,
        )
        members_df, estimated_bytes = scratch.keep(members_df), metrics.get["bytes"]
        representatives_df = members_df.groupBy("component").agg(
            F.min("rank")["key"].alias("keeper")
        )
        assignments_df = lookup(
            members_df,
            representatives_df,
            ["component"],
            "fingerprint",
            table_bytes=estimated_bytes,
        )
        assignments_df = materialize(assignments_df.select("fingerprint", "keeper"))
    joined_df = lookup(
        fingerprints_df,
        assignments_df,
        ["fingerprint"],
        spread_by=None,
        how="left",
        table_bytes=estimated_bytes,
    )
    return joined_df.withColumn("keeper", F.coalesce("keeper", "key"))


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to a forest that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes[root] != nodes
    return np.stack([nodes[root][is_non_root], nodes[is_non_root]])
