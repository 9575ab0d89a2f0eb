"""Deduplicate lines shared by many documents, such as menus, licences and signatures.

Lines are compared by a normalized key: surrounding ASCII whitespace is trimmed and A-Z is lowercased. The sorted runs
in ``line_runs`` store 128-bit hashes rather than the keys themselves. Only built-in Spark functions are used.
"""

import string
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tillhouse.llm.documents import (
    document_key,
    evaluate_once,
    pack_documents,
    unpack_documents,
    sanitize_text,
)
from tillhouse.llm.groups import join_groups
from tillhouse.llm.line_runs import LineRunStore
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize, create_scratch_folder

MIN_KEY_CHARS = 20


def dedup_lines(
    docs_df: DataFrame,
    min_docs: int = 3,
    min_chars: int = MIN_KEY_CHARS,
    batches: int = 4,
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped``. All rows are kept.

    Lines whose key has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents are removed
    from all but the document with the largest id. Null or empty text counts as one empty line and is unchanged.
    Duplicate rows count as one document, and lines repeated only within a document are kept.

    ``batches`` sets how many batches are added to the run store and does not affect the result. Batches are added in
    descending id order, so the first batch containing a line includes the document that keeps it.
    """
    spark = docs_df.sparkSession
    with create_scratch_folder(spark) as folder:
        lines_df = materialize(
            compute_line_hashes(docs_df, min_chars), folder.new_path()
        )
        store = LineRunStore(spark, folder.new_path())
        id_filters = _build_descending_id_filters(lines_df, batches)
        duplicates_df = union_all(
            store.add(str(i), lines_df.filter(id_filter))
            for i, id_filter in enumerate(id_filters)
        )
        # Add 1 for the document that owns the line, which is not included in the duplicates.
        doc_frequency = (count_distinct("document") + 1).alias("holders")
        counts_df = duplicates_df.groupBy("line_hash").agg(
            doc_frequency, count("*").alias("n_rows")
        )
        frequent_df = materialize(
            counts_df.filter(col("holders") >= min_docs), folder.new_path()
        )
        dropped_df = materialize(
            _collect_dropped_lines(
                join_groups(
                    duplicates_df, frequent_df, "line_hash", spread_by="document"
                )
            )
        )
    return _remove_lines(docs_df, dropped_df)


def dedup_new_lines(
    docs_df: DataFrame,
    store: LineRunStore,
    batch_id: str,
    min_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Add an incremental batch to the persistent ``store`` and remove any lines that another document owns.

    The output schema matches ``dedup_lines``. Earlier batches are never reprocessed, so they keep their lines.
    """
    return _remove_lines(
        docs_df,
        _collect_dropped_lines(
            store.add(batch_id, compute_line_hashes(docs_df, min_chars))
        ),
    )


def compute_line_hashes(docs_df: DataFrame, min_chars: int) -> DataFrame:
    """Return ``line_hash``, ``document`` and zero-based ``line_number`` for lines with key length >= ``min_chars``."""
    keyed_df = docs_df.select(
        document_key(), split(sanitize_text(), "\n").alias("lines")
    )
    lines_df = keyed_df.select(
        "document", posexplode("lines").alias("line_number", "line")
    )
    stripped = btrim("line", lit(string.whitespace))
    line_hash = unhex(substring(sha2(_ascii_lower(stripped), 256), 1, 32))
    return lines_df.filter(length(stripped) >= min_chars).select(
        line_hash.alias("line_hash"), "document", "line_number"
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate``, but also changes non-ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _build_descending_id_filters(lines_df: DataFrame, num_batches: int) -> list[Column]:
    """Return filters that split lines into roughly equal batches by descending id. Null ids go in the last batch."""
    doc_id = col("document.doc_id")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        lines_df.agg(percentile_approx(doc_id, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    lower_bound_filters = [
        doc_id.isNotNull() & (doc_id > bound)
        for bound in sorted(set(bounds or []), reverse=True)
    ]
    return [
        wider & ~narrower
        for narrower, wider in pairwise([lit(False), *lower_bound_filters, lit(True)])
    ]


def _collect_dropped_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("document").agg(collect_set("line_number").alias("dropped"))


def _remove_lines(docs_df: DataFrame, dropped_df: DataFrame) -> DataFrame:
    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return concat_ws("\n", transform(remaining_indices, lambda index: lines[index]))

    lines = split(sanitize_text("row.text"), "\n")
    return unpack_documents(
        pack_documents(docs_df).join(dropped_df, "document", "left"),
        text=when(isnull("dropped"), col("row.text")).otherwise(
            evaluate_once(lines, concat_remaining_lines)
        ),
        n_lines=size(lines).cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )
