"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": ("th", "er", "on", "an", "ing", "sh", "ed", "wh", "ly", "ou"),
    "de": ("sch", "ung", "ei", "ü", "tz", "ge", "ß", "pf", "keit", "ä"),
    "ru": ("ст", "но", "ов", "ра", "жи", "ы", "щ", "ко", "ен", "я"),
}

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "Row",
        "size",
        "words",
        "fingerprint",
        "score",
        "guess",
        "plan",
        "draw",
        "whole",
    ),
    *(
        "host",
        "spans",
        "tie",
        "start",
        "n_tokens",
        "license",
        "sketch0",
        "_slice",
        "with.dot",
    ),
)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        " \n\t\r\n ",
        "x",
        "two words",
        "12 345 !?",
        "\x00 nul \x00",
        "😀 🏳️‍🌈 😀",
    ),
    *(
        "ÀÉ İstanbul ΟΔΟΣ e\u0301",
        "日本語のテキストです",
        "a\u00a0b \u2003c  \u3000 d\u0085e  ",
    ),
)


def generate_text(
    seed: int, num_words: int, lang: str = "en", line_words: int = 12
) -> str:
    """Generate lines of random words from a language's syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    separators = (".\n" if (i + 1) % line_words == 0 else " " for i in range(num_words))
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_df(spark, full_rows, COLUMNS)


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Return rows covering edge-case texts, an exact duplicate, a duplicate ID and two null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate = (first_id + 100, generate_text(901, 70))
    shared_id = first_id + 101
    rows += [
        duplicate,
        duplicate,
        (shared_id, generate_text(902, 70)),
        (shared_id, generate_text(903, 70)),
    ]
    return [*rows, (None, generate_text(904, 70)), (None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    """Convert rows to tuples, sorted by ``repr`` to handle nulls and mixed types."""
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan of ``df`` contains a Python execution node."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InArrow", "InPandas"))
