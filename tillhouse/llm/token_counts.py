"""Exact token counts, computed from a histogram of tokenized document lengths.

Each text is tokenized once, and only its length is shuffled. A corpus of T tokens has at most sqrt(2T) + 1
distinct lengths, so the histogram stays small. Totals, quantiles and truncation statistics are all derived from
its suffix sums without rescanning the texts.
"""

import base64
import os
from collections.abc import Callable, Sequence
from fractions import Fraction
from pathlib import Path
from typing import Any

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.groups import with_running_sums
from tillhouse.sources.scratch import materialize

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for byte-level BPE, which rank files do not store. Consuming whitespace in blocks gives
# the same matches, but keeps a run of millions of spaces from overflowing the regex engine's stack.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"""


def length_histogram(docs: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Return ``n_docs`` for each distinct ``n_tokens``. All rows are counted, and a null text has zero tokens.

    ``vocab_path`` is a local ``.tiktoken``, ``.json`` or ``.model`` file, and defaults to ``DEFAULT_VOCABULARY``
    under ``TOKENIZER_DIR``. The tokenizer is broadcast to executors. No special tokens are added, and any in the
    input are encoded as plain text. Histograms from multiple corpora can be combined with a union.
    """
    lengths = docs.select(
        token_count(docs.sparkSession, sanitize_text(), vocab_path).alias("n_tokens")
    )
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """Return one row per length in ``histogram``, with its ``n_docs`` and:

    * ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least this length;
    * ``truncated_tokens``: the corpus token count if every document is truncated to this length;
    * ``quantile``: the fraction of documents of at most this length;
    * ``total_docs``, ``total_tokens``.
    """
    counts = materialize(
        histogram.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    )
    length = col("n_tokens")
    n_docs = col("n_docs")
    docs_at_least = col("docs_at_least")
    total_docs, total_tokens = (
        lit(n).cast("long")
        for n in counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    )
    sums = with_running_sums(
        counts,
        [],
        [length.desc()],
        docs_at_least=n_docs,
        tokens_at_least=length * n_docs,
    )
    return sums.withColumns(
        {
            "truncated_tokens": total_tokens
            - col("tokens_at_least")
            + length * docs_at_least,
            "quantile": (total_docs - docs_at_least + n_docs) / total_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def truncation_totals(sums: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Compute ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit`` from ``suffix_sums`` output."""

    def build_totals_struct(limit: int) -> Column:
        def sum_above_limit(column: str) -> Column:
            return coalesce(F.max(when(col("n_tokens") > limit, col(column))), lit(0))

        tokens_lost = sum_above_limit("tokens_at_least") - limit * sum_above_limit(
            "docs_at_least"
        )
        return struct(
            lit(limit).cast("long").alias("context_limit"),
            sum_above_limit("docs_at_least").alias("docs_cut"),
            (coalesce(F.max("total_tokens"), lit(0)) - tokens_lost).alias(
                "tokens_kept"
            ),
            tokens_lost.alias("tokens_lost"),
        )

    return sums.agg(
        array(*map(build_totals_struct, context_limits)).alias("answers")
    ).select(inline("answers"))


def length_quantiles(sums: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Compute exact length quantiles from ``suffix_sums`` output.

    For each ``share``, ``n_tokens`` is the smallest length that covers that fraction of documents, or null if
    there are no documents.
    """

    def build_quantile_struct(probability: float) -> Column:
        fraction = Fraction(probability).limit_denominator(10**6)
        docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
        is_covered = (
            docs_at_most * fraction.denominator
            >= col("total_docs") * fraction.numerator
        )
        return struct(
            lit(float(probability)).alias("share"),
            F.min(when(is_covered, col("n_tokens"))).alias("n_tokens"),
        )

    return sums.agg(
        array(*map(build_quantile_struct, probabilities)).alias("answers")
    ).select(inline("answers"))


def token_count(
    spark: SparkSession, text: Column, vocab_path: str | None = None
) -> Column:
    """Return the number of tokens in ``text``, which must not be null."""
    tokenizer, encode = _load_tokenizer(Path(vocab_path or _default_vocabulary_path()))
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(encode(broadcast_tokenizer.value, value.as_py())) for value in texts],
            pa.int64(),
        )

    return count(text)


def _default_vocabulary_path() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_VOCABULARY}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY)


def _load_tokenizer(vocab_path: Path) -> tuple[Any, Callable[[Any, str], Sequence]]:
    """Return a picklable tokenizer and a function that encodes text with it."""
    if vocab_path.suffix == ".tiktoken":
        lines = map(bytes.split, vocab_path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            vocab_path.stem,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, lambda tokenizer, text: tokenizer.encode_ordinary(text)
    if vocab_path.suffix == ".json":
        return tokenizers.Tokenizer.from_file(str(vocab_path)), _encode_as_plain_text
    if vocab_path.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_file=str(vocab_path))
        return processor, lambda tokenizer, text: tokenizer.encode(text)
    raise ValueError(f"unknown kind of vocabulary: {vocab_path}")


def _encode_as_plain_text(tokenizer: tokenizers.Tokenizer, text: str) -> Sequence:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False)
