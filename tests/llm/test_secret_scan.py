"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df, get_query_plan, rows_of
from tillhouse.llm.queries import read_table, secret_scan
from tillhouse.llm.secret_model import SecretModel
from tillhouse.llm.secret_samples import generate_training_samples
from tillhouse.llm.secret_scan import scan_secrets

BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX_SECRET = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"


def find_reference_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, regex, group, min_length) in enumerate(BASE_PATTERNS)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark, data_dir) -> SecretModel:
    return SecretModel.fit(
        generate_training_samples(
            read_table(spark, str(data_dir / "sf0.01"), "documents")
        )
    )


def scan_texts(spark, model, texts) -> list[list[tuple]]:
    rows = (
        scan_secrets(create_docs_from_texts(spark, texts), model)
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in sorted(rows)]


def test_query_matches_brute_force(spark, on_each_corpus):
    def check(corpus_dir):
        expected = []
        for row in read_rows(corpus_dir, "documents"):
            spans = find_reference_spans(row["text"], whole_matches=True)
            serialized_spans = ",".join(
                f"{kind}:{start}:{end}" for kind, start, end in spans
            )
            counts = [
                sum(span[0] == kind for span in spans) for kind, *_ in BASE_PATTERNS
            ]
            expected.append(
                (
                    row["doc_id"],
                    *counts,
                    hashlib.sha256(serialized_spans.encode()).hexdigest(),
                    serialized_spans,
                )
            )
        actual = [
            (
                *row[:5],
                ",".join(
                    span for span in row[5].split(",") if not span.startswith("random")
                ),
            )
            for row in rows_of(secret_scan(spark, str(corpus_dir)))
        ]
        assert actual == sorted(expected)

    on_each_corpus(check)


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [
        f'😀 token = "{HEX_SECRET}"',
        "secret: short, PASSWD=qZ8xK2vW9jQ4zX7kP3wY",
        None,
    ]
    create_docs_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = rows_of(
        secret_scan(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    expected = ["assign:2:43,hex:11:43", "assign:15:42", ""]
    assert [row[1:] for row in actual] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in expected
    ]


def test_patterns_match_brute_force_on_fuzzed_text(spark, model):
    fragments = ["token", "Secret", "API_KEY", "paſſwd", "=", ": ", " ", "'", '"']
    fragments += ["abc", HEX_SECRET[:12], "AKIA", "Z9" * 4, "😀", "\n"]
    rng = random.Random(1)
    texts = (
        ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
        + EDGE_CASE_TEXTS
        + ["secret: token: abcdefgh"]
    )
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_texts(spark, model, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_spans_at_same_offset_keep_pattern_order_without_model_duplicates(spark, model):
    assert scan_texts(spark, model, [f'é token = "{HEX_SECRET}"']) == [
        [("assign", 11, 43), ("hex", 11, 43)]
    ]


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    objects = (spark, spark.range(0), spark.sparkContext, pytest)
    identifiers = [name for obj in objects for name in dir(obj) if len(name) > 15]
    identifiers += [
        "src/main/java/org/example/Application",
        "MAXIMUM_RETRY_ATTEMPTS_2024",
        "4000123412341234",
    ]
    detections = scan_texts(
        spark, model, [f"see {token} here" for token in keys + identifiers]
    )
    assert sum(
        spans == [("random", 4, 36)] for spans in detections[: len(keys)]
    ) >= 0.97 * len(keys)
    assert sum(map(bool, detections[len(keys) :])) <= 0.02 * len(identifiers)


def test_model_detects_alphabetic_keys_but_not_concatenated_words(spark, model):
    rng = random.Random(3)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(200)
    ]
    identifiers = [
        name.replace("_", "").lower()
        for obj in (spark.range(0), pytest, string)
        for name in dir(obj)
    ]
    identifiers = [name for name in identifiers if len(name) > 15]
    is_detected = list(map(bool, scan_texts(spark, model, keys + identifiers)))
    assert sum(is_detected[: len(keys)]) >= 0.95 * len(keys)
    assert sum(is_detected[len(keys) :]) <= 0.02 * len(identifiers)


def test_model_learns_from_custom_labels(spark):
    samples = [
        ("zq" * 20, True),
        ("ab" * 20, False),
        (None, True),
        ("", False),
        ("äö", True),
        ("ab" * 900, None),
    ]
    custom_model = SecretModel.fit(
        create_df(spark, samples, "sample string, is_random boolean")
    )
    assert scan_texts(spark, custom_model, ["zq" * 10, "ab" * 10]) == [
        [("random", 0, 20)],
        [],
    ]


def test_scan_handles_long_text_with_many_secrets(spark, model):
    text = f"é password={HEX_SECRET} " * 40_000 + "A1" * 200_000
    (spans,) = scan_texts(spark, model, [text])
    assert spans == [
        *find_reference_spans(text),
        ("random", len(text) - 400_000, len(text)),
    ]


def test_rows_are_scanned_independently_without_python_udf_or_shuffle(
    spark, model, capsys
):
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark, [(None, HEX_SECRET), (None, HEX_SECRET), (1, HEX_SECRET), (1, None)]
        ),
        "secrets",
    )
    scanned_df = scan_secrets(docs_df, model)
    assert rows_of(scanned_df.selectExpr("doc_id", "size(secrets)")) == [
        (None, 1),
        (None, 1),
        (1, 0),
        (1, 1),
    ]
    assert_columns_preserved(scanned_df)
    assert not re.search("Exchange|Python", get_query_plan(scanned_df, capsys))
