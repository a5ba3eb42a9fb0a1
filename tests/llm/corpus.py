"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import make_dataframe

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

SYLLABLES = {
    "en": ("th", "ing", "wh", "ea", "ou", "ly", "er"),
    "de": ("sch", "keit", "ung", "ü", "pf", "ie", "er"),
    "el": ("αι", "ος", "με", "τη", "κα", "νο"),
}

# Column names the operators use internally, included to test for name collisions.
COLLIDING_COLUMN_NAMES = (
    "_row",
    "_text_hash",
    "_range",
    "row",
    "block",
    "bucket",
    "words",
    "spans",
    "item_ids",
    "fingerprint",
    "leader",
    "position",
    "label",
    "n",
    "size",
    "group",
    "shard",
    "slot",
    "draw",
    "domain",
    "n_tokens",
    "n_words",
    "n_hit",
    "kept",
    "owner",
    "score",
    "odd.name",
)


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(99)
    duplicate_row = (9005, generate_text(rng, 60), "en", "src1")
    return [
        (9000, None, None, None),
        (9001, "", "en", "src1"),
        (9002, " \t\r\n\x0b\x0c", "de", None),
        (9003, "One", None, "src2"),
        (9004, generate_text(rng, long_text_words), "en", "src1"),
        duplicate_row,
        duplicate_row,
        (9005, generate_text(rng, 40), "en", "src1"),
        (None, generate_text(rng, 50, "de"), "de", "src2"),
        (None, duplicate_row[1], "en", "src2"),
        (-7, "Ünï code İ K 😀\x00 nul\x1c\x85 " + "x" * 300 + " 12345", "el", "src3"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, adding extra columns with colliding names."""
    df = make_dataframe(spark, COLUMNS, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    return df.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def runs(positions: Iterable[int]) -> tuple[tuple[int, int], ...]:
    """Merge consecutive positions into maximal half-open (start, end) spans."""
    covered = set(positions)
    starts = sorted(pos for pos in covered if pos - 1 not in covered)
    return tuple(
        zip(starts, sorted(pos + 1 for pos in covered if pos + 1 not in covered))
    )
