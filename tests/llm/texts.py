"""Synthetic text and shared helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

_SYLLABLES = "th er an in on re ed nd ha at en es ing tion st ou ly wh ble".split()


def words(seed: object, n_words: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def prose(seed: object, n_words: int) -> str:
    """Generate a sentence of ``n_words`` synthetic words."""
    return " ".join(words(seed, n_words)).capitalize() + "."


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace (reference implementation)."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


# Covers null, empty and whitespace-only text, a very long document, Unicode and control characters,
# a duplicate row, a duplicate ID with different text, and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "\n".join(prose(("long", n), 250) for n in range(600))),
    (
        5,
        "É İ ß 漢字 😀 a\N{NO-BREAK SPACE}b \x00 \x1c ▁ e\N{COMBINING ACUTE ACCENT} <|endoftext|>",
    ),
    (6, prose("twice", 90)),
    (6, prose("twice", 90)),
    (7, prose("one", 70)),
    (7, prose("other", 70)),
    (None, prose("nameless", 70)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, with dummy map columns for testing name collisions."""
    dummy_columns = [
        F.create_map(F.lit("k"), F.lit(1)).alias(name) for name in extra_columns
    ]
    return make_df(spark, "doc_id long, text string", rows).select("*", *dummy_columns)


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
