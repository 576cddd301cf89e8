"""Derive token labels from document labels, for corpora without span annotations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmere.llm.corpus import extract_words
from eventmere.llm.crf import GRAM_LENGTHS, STEM_LENGTHS
from eventmere.operators.joins import lookup
from eventmere.results import observe_metrics
from eventmere.sources.scratch import Scratch

SNIPPET_WORDS = 16

_WILSON_Z_SCORE = 3.0
_MIN_FREQUENCY_RATIO = 3.5


def label_tokens(sample: DataFrame, scratch: Scratch) -> DataFrame:
    """Split a bounded sample of ``text`` and ``toxic`` rows into snippets of ``words`` and ``tags``.

    Snippets from clean texts have all tags set to false. Snippets from toxic texts are kept only
    if they contain a toxic word, and those words are tagged. The remaining snippets are dropped
    because their labels are unknown.
    """
    tokenized = sample.select("toxic", extract_words(F.col("text")).alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(SNIPPET_WORDS)
    )
    snippets = tokenized.select("*", F.explode(starts).alias("start")).select(
        "toxic", F.slice("words", F.col("start"), SNIPPET_WORDS).alias("words")
    )
    candidates = snippets.where("toxic").select(
        "words", F.explode("words").alias("word")
    )
    tags = F.transform("words", lambda word: F.array_contains("telling", word))
    toxic_snippets = (
        lookup(
            candidates,
            scratch.keep(find_toxic_words(tokenized, scratch)),
            ["word"],
            "words",
        )
        .groupBy("words")
        .agg(F.collect_set("word").alias("telling"))
        .select("words", tags.alias("tags"))
    )
    clean_tags = F.array_repeat(F.lit(False), F.size("words"))
    return toxic_snippets.union(
        snippets.where(~F.col("toxic")).select("words", clean_tags)
    )


def find_toxic_words(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``word`` with a subword that is significantly overrepresented in toxic texts.

    ``texts`` has ``words`` and ``toxic`` columns. A subword is the whole word, a prefix, a suffix
    or an inner n-gram. Occurrences are deduplicated by their two adjacent words, so duplicate texts
    and repeated lines don't inflate the counts. Each word is assigned its highest-scoring subword.
    Each subword is then rescored on only its assigned words, so that a short subword can't qualify
    just by being part of a longer toxic one.
    """
    position = F.col("at")
    context_hash = F.xxhash64(
        F.get("words", position - 1), F.lit(0), F.get("words", position + 1)
    )
    word_counts, totals = observe_metrics(
        texts.select("*", F.posexplode("words").alias("at", "word"))
        .select("toxic", "word", context_hash)
        .distinct()
        .groupBy("word")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("uses")),
        toxic=F.sum("toxic"),
        clean=F.sum(F.col("uses") - F.col("toxic")),
    )
    word_counts = scratch.keep(word_counts)
    weighted_toxic_count = _MIN_FREQUENCY_RATIO * totals.get["toxic"]
    threshold = weighted_toxic_count / max(
        weighted_toxic_count + totals.get["clean"], 1
    )
    subwords = word_counts.withColumn(
        "piece", F.explode(_extract_subwords(F.col("word")))
    )
    # A word has dozens of subwords and few are toxic, so shuffle only the per-subword sums.
    sums = F.sum("toxic"), F.sum("uses")
    toxic_subwords = scratch.keep(
        subwords.groupBy("piece")
        .agg(_wilson_lower_bound(*sums).alias("share"))
        .where(F.col("share") > threshold)
    )
    assigned_word_sums = (total.over(Window.partitionBy("piece")) for total in sums)
    return (
        lookup(subwords, toxic_subwords, ["piece"], spread_by="word")
        .groupBy("word", "toxic", "uses")
        .agg(F.max_by("piece", F.struct("share", "piece")).alias("piece"))
        .withColumn("share", _wilson_lower_bound(*assigned_word_sums))
        .where(F.col("share") > threshold)
        .select("word")
    )


def _extract_subwords(word: Column) -> Column:
    """Return the distinct subwords of a word, using a space as the word boundary marker."""
    right_padded = F.concat(word, F.lit(" "))
    padded = F.concat(F.lit(" "), right_padded)
    ngrams = (
        F.regexp_extract_all(right_padded, F.lit(f"(?=(.{{{n}}}))."), 1)
        for n in GRAM_LENGTHS
    )
    prefixes = F.array(padded, *(F.left(padded, F.lit(n + 1)) for n in STEM_LENGTHS))
    return F.array_distinct(F.concat(prefixes, *ngrams))


def _wilson_lower_bound(n_toxic: Column, n_total: Column) -> Column:
    """Return the Wilson lower bound on the proportion of a subword's occurrences in toxic texts."""
    z = _WILSON_Z_SCORE
    return (
        n_toxic + z**2 / 2 - z * F.sqrt(n_toxic * (1 - n_toxic / n_total) + z**2 / 4)
    ) / (n_total + z**2)
