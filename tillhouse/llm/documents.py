"""Helpers for building document keys, tokenizing text and adding result columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """Build a document key from the id and text hash. It sorts by id and is never null, so plain equi-joins work."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("document")


def sanitize_text(column: str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(column, lit("")))


def tokenize_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct so that operator output cannot overwrite input columns.

    ``row.text`` is set to null to avoid duplicating the text; pass ``text`` to ``unpack_documents`` to restore it.
    """
    return docs.select(
        "doc_id",
        "text",
        struct("*").withField("text", lit(None).cast("string")).alias("row"),
    )


def unpack_documents(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct from ``pack_documents`` and add ``results``, overwriting columns of the same name."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for each array element."""
    return transform(array(value), lambda computed: func(computed))[0]
