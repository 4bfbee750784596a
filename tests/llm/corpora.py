"""Small synthetic corpora for tests."""

import random

SYLLABLES = ["ka", "lo", "mi", "né", "ßu", "ta", "ro", "vi", "shi", "ON"]

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key size draw copies score block node piece length offset identity bucket position ids"
    " words result shard host path rule verdict vector slice serial sketch"
).split()

LONG_TEXT_WORDS = 60_000


def generate_text(seed, num_words):
    """Generate random words. Texts from different seeds share almost no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = spark.createDataFrame(padded_rows, "doc_id long, text string, source string")
    return df.coalesce(num_partitions)


def with_conflicting_columns(df):
    """Add extra columns that an operator must ignore and pass through."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "web"),
    (4, "One", "books"),
    (5, generate_text(5, 40), None),
    (5, generate_text(5, 40), None),
    (6, generate_text(6, 30), "books"),
    (6, generate_text(7, 30), "books"),
    (None, generate_text(8, 20), "web"),
    (9, generate_text(9, LONG_TEXT_WORDS), "web"),
    (10, "naïve\u00a0café 漢字 🙂\x00 it's <|endoftext|>", ""),
]


def make_edge_case_documents(spark):
    """Create documents with nulls, blank and long texts, duplicate rows and ids, and
    conflicting column names.
    """
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
