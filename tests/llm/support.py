"""Helpers for building small test corpora."""

import random

from pyspark.sql.functions import lit

from clickgrove.sources.small import from_rows

# Column names that collide with those the operators use, plus one that requires quoting.
CLASHING_COLUMNS = (
    "_working",
    "text_hash",
    "Score",
    "count",
    "pos",
    "col",
    "size",
    "toxic",
    "n_lines",
    "a.b",
)

# A null id, a null text, empty and whitespace-only texts, and a duplicate row.
EDGE_CASE_ROWS = [
    (None, "a lone text"),
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    *[(9004, "said twice")] * 2,
]


def documents(spark, rows):
    """Build a DataFrame of ``(doc_id, text)`` rows. Bare texts get their zero-based index as ``doc_id``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return from_rows(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def random_words(n_words, seed, n_distinct=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(n_distinct)}" for _ in range(n_words)]


def random_text(n_words, seed, n_distinct=5000):
    return " ".join(random_words(n_words, seed, n_distinct))


def has_python_udf(plan):
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
