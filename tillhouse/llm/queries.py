"""Queries that run each operator on a corpus: a directory of ``documents``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.html_text import extract_text
from tillhouse.llm.language import LanguageModel
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.mixing import Mixture, assign_round_robin_weights
from tillhouse.llm.quality import build_quality_report
from tillhouse.llm.secret_model import SecretModel
from tillhouse.llm.secret_samples import generate_training_samples
from tillhouse.llm.secret_scan import CANDIDATE_PATTERN, SECRET_PATTERNS, scan_secrets
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.substring_dedup import dedup_substrings
from tillhouse.llm.token_counts import length_histogram, suffix_sums

FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its regex-matched spans, and all its spans."""
    docs = read_table(spark, sf_dir, "documents")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != CANDIDATE_PATTERN.kind
    )
    return scan_secrets(
        docs, SecretModel.fit(generate_training_samples(docs)), whole_matches=True
    ).select(
        "doc_id",
        *[count_secrets(pattern.kind) for pattern in SECRET_PATTERNS],
        sha2(_format_spans(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
        count_secrets(CANDIDATE_PATTERN.kind),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds. The fifth is flagged as ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_length_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per token length, with totals, its quantile and what truncating to that length would retain."""
    return suffix_sums(length_histogram(read_table(spark, sf_dir, "documents")))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using its source as the host."""
    return build_quality_report(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the deduplicated text."""
    deduplicated = dedup_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitize_text(), 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with duplicate substrings removed, along with the removed spans."""
    return dedup_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (col("n_removed_chars") > 0).alias("has_repeats"),
        "n_removed_chars",
        _format_spans(col("removed_spans"), "start", "end").alias("removed_spans"),
        "text",
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_text(read_table(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate component."""
    components = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words each document contributes to a mixture with round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, sf_dir, "documents")
    return Mixture(docs, assign_round_robin_weights(docs)).report()


def _format_spans(spans: Column, *fields: str) -> Column:
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", *[span[field] for field in fields])
        ),
    )
