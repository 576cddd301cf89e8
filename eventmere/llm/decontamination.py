"""Find benchmark passages in training texts by spaced seeds, with built-in functions only.

A seed hashes the tokens under the ones of a mask and ignores those under its zeros, so it survives
substituted words. Seeds of both sides are joined, and the tokens around each hit are compared.
The masks are lossless: every overlap that would pass the comparison holds an intact seed.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmere.functions.values import evaluate_once
from eventmere.llm.corpus import (
    drop_rows,
    extract_words,
    row_key,
    text_or_empty,
    join_results,
)
from eventmere.operators.joins import lookup
from eventmere.results import observe_metrics
from eventmere.sources.scratch import Scratch, materialize

# The sieve is a Bloom filter with at most this many words of 64 bits, whatever the benchmark.
_BLOOM_FILTER_WORDS = 2**21
_CHUNK_TOKENS = 2048


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is ``window`` aligned tokens with at most ``substitutions`` differences.

    An item shorter than the window must match whole, with a share of the substitutions as far as
    the masks are sure to find it. One shorter than every mask is too slight to match anything.
    """

    masks: tuple[str, ...] = ("111111", "1101111", "11110011", "110101011", "111001011")
    window: int = 15
    substitutions: int = 3

    def __post_init__(self) -> None:
        if (
            any(mask.strip("01") or mask[0] != "1" for mask in self.masks)
            or self.window > 32
        ):
            raise ValueError(
                "Masks are ones and zeros that start with 1; a window is 32 at most"
            )
        if not self.is_lossless(self.window, self.substitutions):
            raise ValueError(
                "These masks would miss overlaps with that many substitutions"
            )

    @property
    def margin(self) -> int:
        """How many tokens before a seed a window that holds it may start."""
        return self.window - min(map(len, self.masks))

    def is_lossless(self, length: int, substitutions: int) -> bool:
        """Whether some mask fits between the substitutions, wherever in ``length`` they fall."""
        placed = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(length - len(mask) + 1)
        ]
        cases = combinations(range(length), substitutions)
        return all(any(seed.isdisjoint(case) for seed in placed) for case in cases)

    def matches_needed(self, length: int) -> int:
        """How many tokens of a window must agree with an item of ``length`` tokens."""
        length = min(length, self.window)
        shares = range(length * self.substitutions // self.window + 1)
        return length - max(
            (n for n in shares if self.is_lossless(length, n)), default=0
        )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """One row per document, benchmark item and alignment at which the two overlap.

    Columns: ``doc_id``, ``item_id``, ``doc_start``, ``item_start`` and ``length`` in tokens (runs
    of letters and digits, in any case), and the document's ``key``. The span reaches from the first
    window that passes to the last. Repeated rows of either table give one overlap.
    """
    seeds = seeds or SpacedSeeds()
    needed = F.lit([seeds.matches_needed(length) for length in range(seeds.window + 1)])
    index, size = observe_metrics(
        _generate_seeds(
            benchmark.select("item_id", "text").distinct(), F.col("item_id"), seeds
        )
        .where(
            F.col("position") + F.get(F.lit([*map(len, seeds.masks)]), "mask")
            <= F.col("size")
        )
        .select(
            "seed",
            F.col("key").alias("item_id"),
            F.col("position").alias("item_position"),
            F.col("size").alias("item_size"),
            _get_seed_context(seeds).alias("item_context"),
            F.get(needed, F.least("size", F.lit(seeds.window))).alias("needed"),
        ),
        bytes=F.sum(
            8 * F.size("item_context") + F.octet_length(F.concat_ws("", "item_id")) + 64
        ),
    )
    index = materialize(index)

    # Only seeds that pass the sieve are given their context, and only they can be shuffled.
    word, bits = _bloom_filter_position(F.col("seed"))
    sieve = index.groupBy(word.alias("word")).agg(F.bit_or(bits).alias("bits"))
    passes = (word == F.col("word")) & (F.col("bits").bitwiseAND(bits) == bits)
    hits = (
        _generate_seeds(documents, row_key("text"), seeds)
        .join(F.broadcast(sieve), passes, "left_semi")
        .select(
            "key", "seed", "position", "size", _get_seed_context(seeds).alias("context")
        )
    )
    scratch = Scratch(documents.sparkSession)
    return _verify_candidates(
        lookup(hits, index, ["seed"], "key", "inner", size.get["bytes"], scratch), seeds
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``contaminated``, and how many items it overlaps.

    ``item_id`` and ``overlap_tokens`` describe its longest overlap; of equal ones the least item
    wins. Null and empty texts overlap nothing, on either side. Rows with a null or repeated id are
    each judged by their own text. Other columns are ignored. An empty benchmark flags nothing.
    """
    per_item = (
        find_overlaps(documents, benchmark, seeds)
        .groupBy("key", "item_id")
        .agg(F.max("length").alias("length"))
    )
    verdicts = per_item.groupBy("key").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("length"), "item_id")).alias("item_id"),
        F.max("length").alias("overlap_tokens"),
    )
    return join_results(documents, materialize(verdicts), row_key("text")).select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("overlap_tokens", F.lit(0)).alias("overlap_tokens"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """The rows that ``flag_contaminated`` leaves unflagged, with all their columns."""
    return drop_rows(
        documents, find_overlaps(documents, benchmark, seeds), row_key("text")
    )


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def _generate_seeds(texts: DataFrame, key: Column, seeds: SpacedSeeds) -> DataFrame:
    """One row per token ``position`` and ``mask``.

    A text, padded with empty words, is cut into overlapping pieces of hashed ``tokens``. So the
    hits that a task holds at once don't grow with the text.
    """
    before, after = (
        F.array_repeat(F.lit(""), count) for count in (seeds.margin, seeds.window)
    )
    words = F.concat(before, extract_words(text_or_empty()), after)
    size = F.col("size")
    piece = F.col("piece")
    offset = F.col("offset")
    pieces = F.when(size > 0, F.sequence(F.lit(0), size - 1, F.lit(_CHUNK_TOKENS)))
    own_words = F.slice("words", piece + 1, seeds.margin + _CHUNK_TOKENS + seeds.window)
    offsets = F.sequence(F.lit(0), F.least(size - piece, F.lit(_CHUNK_TOKENS)) - 1)
    masked = [
        F.xxhash64(
            F.lit(n),
            *(
                F.get("tokens", offset + (seeds.margin + i))
                for i in _get_mask_offsets(mask)
            )
        )
        for n, mask in enumerate(seeds.masks)
    ]
    return (
        texts.select(key.alias("key"), words.alias("words"))
        .withColumn("size", F.size("words") - seeds.margin - seeds.window)
        .withColumn("piece", F.explode(pieces))
        .select("key", size, piece, evaluate_once(own_words).alias("words"))
        .withColumn("tokens", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("offset", F.explode(offsets))
        .select("*", F.posexplode(F.array(*masked)).alias("mask", "seed"))
        .withColumn("position", piece + offset)
    )


def _get_seed_context(seeds: SpacedSeeds) -> Column:
    """The tokens of all windows that can hold the seed at ``position``."""
    return F.slice("tokens", F.col("offset") + 1, seeds.margin + seeds.window)


def _bloom_filter_position(seed: Column) -> tuple[Column, Column]:
    """A seed's word in the sieve, and its four bits there. A shift reads only six bits."""
    one = F.lit(1).cast("bigint")
    shifts = [
        F.shiftrightunsigned(seed, start).cast("int") for start in (40, 46, 52, 58)
    ]
    bits = [F.call_function("shiftleft", one, shift) for shift in shifts]
    return seed.bitwiseAND(_BLOOM_FILTER_WORDS - 1), reduce(Column.bitwiseOR, bits)


def _verify_candidates(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Bit ``i`` of ``agreement`` says whether the two contexts have the same word at ``i``.

    It is folded rather than unrolled: unrolled, it joins the generated loop over all seeds, which
    then grows too large for the JVM to compile.
    """

    def agrees(token: Column, other: Column) -> Column:
        return ((token == other) & (token != F.xxhash64(F.lit("")))).cast("bigint")

    def start_if_passing(index: int) -> Column:
        window = F.shiftright("agreement", index).bitwiseAND(2**seeds.window - 1)
        passing = F.bit_count(window) >= F.col("needed")
        return F.when(passing, F.col("position") + (index - seeds.margin))

    flags = F.reverse(F.zip_with("context", "item_context", agrees))
    agreement = F.aggregate(
        flags, F.lit(0).cast("bigint"), lambda bits, flag: 2 * bits + flag
    )
    starts = F.array(*map(start_if_passing, range(seeds.margin + 1)))
    shift = F.col("shift")
    start = F.greatest("first", "shift", F.lit(0))
    stop = F.least(F.col("last") + seeds.window, shift + F.col("item_size"), "size")
    return (
        hits.withColumn("agreement", agreement)
        .withColumn("shift", F.col("position") - F.col("item_position"))
        .withColumn("start", F.explode(starts))
        .where(F.col("start").isNotNull())
        .groupBy("key", "size", "item_id", "item_size", "shift")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .select(
            "key.doc_id",
            "item_id",
            start.alias("doc_start"),
            (start - shift).alias("item_start"),
            (stop - start).alias("length"),
            "key",
        )
    )
