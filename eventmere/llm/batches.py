"""Process Arrow text batches in chunks, so task memory usage doesn't grow with batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**20
BATCH_BYTES = 8 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, chunk_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], chunk_bytes):
            yield batch[chunk]


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole texts in an Arrow UDF, treating nulls as empty strings."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return apply_in_chunks(F.coalesce(text, F.lit("")))


def to_lowercase_code_points(
    texts: list[str], char_filter: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat array of lowercase code points, along with their offsets.

    Characters rejected by ``char_filter`` become 0, and each text is terminated by an extra 0.
    """
    code_points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    lookup = np.zeros(len(is_present), np.uint32)
    lookup[is_present] = [
        ord(c.lower()[0]) * char_filter(c) for c in map(chr, np.flatnonzero(is_present))
    ]
    return lookup[code_points], sizes_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
