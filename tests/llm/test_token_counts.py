import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of
from tillhouse.llm.queries import token_length_distribution
from tillhouse.llm.token_counts import (
    TOKENIZER_DIR_ENV_VAR,
    length_histogram,
    length_quantiles,
    suffix_sums,
    truncation_totals,
)

HISTOGRAM_SCHEMA = "n_tokens long, n_docs long"


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR])


@pytest.fixture(scope="module")
def lengths_of(vocabularies):
    """Return a token counter for the default vocabulary that uses a different library than the code under test."""
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_query_matches_brute_force(spark, on_each_corpus, lengths_of):
    def check(corpus_dir):
        lengths = lengths_of(row["text"] for row in read_rows(corpus_dir, "documents"))
        expected = [
            (
                limit,
                lengths.count(limit),
                sum(n >= limit for n in lengths),
                sum(n for n in lengths if n >= limit),
                sum(min(n, limit) for n in lengths),
                sum(n <= limit for n in lengths) / len(lengths),
                len(lengths),
                sum(lengths),
            )
            for limit in sorted(set(lengths))
        ]
        assert rows_of(token_length_distribution(spark, str(corpus_dir))) == expected

    on_each_corpus(check)


def test_histogram_supports_multiple_tokenizer_formats(spark, vocabularies, lengths_of):
    texts = [*EDGE_CASE_TEXTS, generate_text(1), "a <|endoftext|> </s> b"]
    sp_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabularies / "piece_bpe_32k.model")
    )
    expected = {
        "byte_bpe_50k.json": lengths_of(texts),
        "byte_bpe_50k.tiktoken": lengths_of(texts),
        "piece_bpe_32k.model": [len(sp_tokenizer.encode(text or "")) for text in texts],
    }
    for filename, lengths in expected.items():
        assert dict(
            rows_of(
                length_histogram(
                    create_docs_from_texts(spark, texts), str(vocabularies / filename)
                )
            )
        ) == Counter(lengths)


def test_histogram_handles_long_character_runs_duplicate_rows_and_conflicting_columns(
    spark, lengths_of
):
    texts = [
        "a" * 1_100_000,
        "x" + " " * 1_100_000 + "y",
        "\n" * 1_100_000,
        "twice",
        "twice",
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [(None, text) for text in texts]), "n_tokens", "n_docs"
    )
    assert dict(rows_of(length_histogram(docs_df))) == Counter(lengths_of(texts))


def test_computes_truncation_totals_and_quantiles_from_merged_histograms(spark):
    sums_df = suffix_sums(
        create_df(spark, [(0, 1), (5, 2), (5, 4), (20, 2), (100, 1)], HISTOGRAM_SCHEMA)
    )
    expected_totals = [
        (0, 9, 0, 170),
        (5, 3, 45, 125),
        (7, 3, 51, 119),
        (100, 0, 170, 0),
        (4096, 0, 170, 0),
    ]
    assert rows_of(truncation_totals(sums_df, [0, 5, 7, 100, 4096])) == expected_totals
    expected_quantiles = [(0.0, 0), (0.1, 0), (0.7, 5), (0.71, 20), (1.0, 100)]
    assert (
        rows_of(length_quantiles(sums_df, [0, 0.1, 0.7, 0.71, 1])) == expected_quantiles
    )


def test_empty_histogram_returns_zero_totals_and_null_quantiles(spark):
    sums_df = suffix_sums(create_df(spark, [], HISTOGRAM_SCHEMA))
    assert rows_of(truncation_totals(sums_df, [8])) == [(8, 0, 0, 0)]
    assert rows_of(length_quantiles(sums_df, [0.5])) == [(0.5, None)]
