from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    generate_text,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of
from tillhouse.llm.mixing import Mixture
from tillhouse.llm.queries import source_mixing


def create_weights_df(spark, *source_weights):
    return create_df(spark, source_weights, "source string, weight double")


def compute_reference_targets(sizes: dict) -> dict:
    """Compute per-source targets, capping each at three times the source size and redistributing the excess."""
    weights = {
        source: rank % 3 + 1
        for rank, source in enumerate(
            sorted(sizes, key=lambda name: (name is None, name))
        )
    }
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_query_meets_source_targets(spark, on_each_corpus):
    def check(folder):
        docs = {
            row["doc_id"]: (row["source"], len(split_words(row["text"])))
            for row in read_rows(folder, "documents")
        }
        doc_sizes = defaultdict(list)
        for source, size in docs.values():
            doc_sizes[source].append(size)
        targets = compute_reference_targets(
            {source: sum(sizes) for source, sizes in doc_sizes.items()}
        )
        sampled_by_source = Counter()
        report_rows = rows_of(source_mixing(spark, str(folder)))
        assert [row[0] for row in report_rows] == sorted(docs)
        for doc_id, size, source_size, target, sampled_words, source in report_rows:
            assert (source, size) == docs[doc_id]
            assert (source_size, target) == (
                sum(doc_sizes[source]),
                pytest.approx(targets[source]),
            )
            assert sampled_words in (0, size, 2 * size, 3 * size)
            sampled_by_source[source] += sampled_words
        assert all(
            abs(sampled_by_source[source] - target) <= max(doc_sizes[source])
            for source, target in targets.items()
        )
        assert sampled_by_source.total() <= sum(map(sum, doc_sizes.values()))

    on_each_corpus(check)


def test_every_prefix_matches_weights_and_order_depends_only_on_seed(spark):
    docs = create_docs_df(
        spark,
        [(n, generate_text(n, 10), "rare" if n < 40 else "hot") for n in range(300)],
    )
    weights = create_weights_df(spark, ("rare", 1.0), ("hot", 3.0))

    def collect_mix(df, seed=0):
        return rows_of(
            Mixture(df, weights, seed=seed).documents(),
            "position",
            "source",
            "epoch",
            "doc_id",
        )

    mix = collect_mix(docs)
    assert [row[0] for row in mix] == list(range(0, 3000, 10))
    assert all(
        abs(sum(row[1] == "rare" for row in mix[:end]) - end / 4) <= 1
        for end in range(300)
    )
    assert [epoch for _, source, epoch, _ in mix if source == "rare"] == [0] * 40 + [
        1
    ] * 35
    assert collect_mix(docs.repartition(5)) == mix != collect_mix(docs, seed=1)


def test_handles_edge_case_rows_and_weights_when_budget_exceeds_available_data(spark):
    rows = [
        (None, "a b", None),
        *[(1, "a b c", "x")] * 2,
        (2, None, "x"),
        (3, "a", "zero"),
        (4, "a", "none"),
    ]
    weights = create_weights_df(
        spark,
        (None, 1.0),
        ("x", 0.5),
        ("x", 0.5),
        ("zero", 0.0),
        ("none", None),
        ("absent", 9.0),
    )
    mixture = Mixture(
        with_conflicting_columns(create_docs_df(spark, rows), "epoch"),
        weights,
        budget=1000,
        max_epochs=2,
    )
    expected = [
        (None, 4.0, 4),
        (1, 12.0, 6),
        (1, 12.0, 6),
        (2, 12.0, 0),
        (3, 0.0, 0),
        (4, 0.0, 0),
    ]
    assert rows_of(mixture.report(), "doc_id", "target", "taken") == expected
    assert rows_of(mixture.documents(), "doc_id", "epoch") == [
        (None, 0),
        (None, 1),
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
    ]
    assert_columns_preserved(mixture.documents())
