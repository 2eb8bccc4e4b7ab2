"""Small tables, made up for the tests, with the awkward rows that crawled text has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "This line is made up for the test and has more than forty characters"


def document_rows() -> list[tuple]:
    """Nulls, blanks, repeated rows, equal texts, a shared long line and one long text."""
    texts = {
        1: "one small text", 2: "one small text", 3: None, 4: "", 5: " ", 6: f"first\n{LONG}\nlast",
        7: f"{LONG}", 8: f"\t{LONG.upper()} \r\nother", 9: f"{LONG}\n{LONG}\n", 10: f"{LONG}\x0b\n\n", 11: "ÄÖ " + LONG,
        12: "word " * 30_000, 13: "x" * 50_000, 14: "one small text", 15: "naïve café 你好 <|endoftext|> don't", 16: "a\n" * 300,
    }
    rows = [(i, text, "en", "s", len(text) if text else 0) for i, text in texts.items()]
    return [*rows, rows[0], (None, "one small text", None, None, None), (None, None, None, None, None)]


def documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The rows with further columns, named like those that operators add."""
    extra = "kept boolean, n_tokens string, n_lines long, digest string, row long, shard int, score string"
    rows = document_rows() if rows is None else rows
    return spark.createDataFrame([(*r, None, "x", 1, "y", 2, 3, "z") for r in rows], f"{DOCS}, {extra}")
