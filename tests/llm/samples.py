"""Small test corpora. All words, languages and toxic terms are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "de": "sch ein ung keit ver ü ach tz en pf ber lich".split(),
    "en": "th ing ed wh ou ly ea st ion sh an or".split(),
    "fr": "eau é que ment oi eux è ç ier tre aux elle".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row key score count fingerprint n_tokens rejected stays seed position tokens bucket words "
    "toxic host own language item_id window tie shard start draw _slice a.b"
).split()


def make_prose(seed: int, n_words: int = 60, language: str = "en") -> str:
    """Generate random words in ``language``, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, make_prose(1), "en", "a", 1),
    (1, make_prose(1), "en", "a", 1),
    (1, make_prose(2), None, None, None),
    (None, make_prose(3), "en", "a", 1),
    (None, None, None, None, None),
    (4, None, "en", "b", 0),
    (5, "", "en", "b", 0),
    (6, " \t\r\n\x0b\x0c", "", "", 0),
    (-7, "İ ẞ Σς e\u0301 😀\x00x\u00a0y <|endoftext|> It's 12", "en", "b", 1),
    (8, make_prose(8, 30_000), "en", "a", 1),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names could collide with an operator's internal columns."""
    return df.select(
        "*", *(F.lit("extra").alias(n) for n in CLASHING_COLUMNS if n not in df.columns)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with clashing extra columns. Rows may omit trailing columns."""
    return with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
