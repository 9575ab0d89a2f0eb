import numpy as np
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, create_df, get_query_plan, rows_of
from tillhouse.llm.quality import (
    QualityRules,
    fit_prior,
    filter_by_quality,
    build_quality_report,
    extract_url_host,
)
from tillhouse.llm.queries import quality_rules


def test_query_matches_sql_and_rejects_base_rule_failures(spark, on_each_corpus):
    def check(corpus_dir):
        report_df = quality_rules(spark, str(corpus_dir))
        assert_matches_sql(
            report_df.select(report_df.columns[:7]), corpus_dir, "quality_measures"
        )
        assert report_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()

    on_each_corpus(check)


def test_predictions_match_quality_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] == 1
        for row in read_rows(data_dir / "sf0.01", "labels")
    }
    predictions = rows_of(
        quality_rules(spark, str(data_dir / "sf0.01")).filter("NOT base_failed"),
        "doc_id",
        "kept",
    )
    assert (
        np.mean(
            [
                is_kept == labels[doc_id]
                for doc_id, is_kept in predictions
                if doc_id in labels
            ]
        )
        > 0.99
    )


def test_rule_threshold_boundaries(spark):
    cases = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["few_words"],
        f"{generate_text(2, 25)} {generate_text(2, 25)} {generate_text(3, 50)}": [],
        f"{generate_text(2, 25)} {generate_text(2, 25)} {generate_text(3, 49)}": [
            "repeated_words"
        ],
        generate_text(4, 100) + "#" * 10: [],
        generate_text(4, 100) + "#" * 11: ["symbols"],
        generate_text(5) + "\nmore" * 3: [],
        generate_text(5) + "\nmore" * 4: ["repeated_lines"],
        generate_text(6) + "x" * 900: ["word_length"],
    }
    assert rows_of(
        build_quality_report(create_docs_from_texts(spark, cases)),
        "doc_id",
        "failed_rules",
    ) == list(enumerate(cases.values()))


def test_report_handles_long_repetitive_text(spark):
    report_df = build_quality_report(
        create_docs_from_texts(spark, ["again\n" * 300_000 + "end"])
    )
    assert rows_of(report_df, "n_words", "n_dup_lines", "n_repeat_words") == [
        (300_001, 299_999, 300_000)
    ]


def test_clean_documents_are_dropped_only_for_hosts_with_enough_failures(spark):
    counts_by_host = {"spam": (45, 5), "unlucky": (2, 1), None: (30, 1)}
    counts_by_host |= {f"fair{n}": (n % 3, 20) for n in range(20)}
    rows = [
        (text, host)
        for host, (n_failed, n_clean) in counts_by_host.items()
        for text in ["short"] * n_failed + [generate_text(1)] * n_clean
    ]
    docs_df = create_docs_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    host_stats = {row.host: row for row in build_quality_report(docs_df).collect()}
    assert [host for host, row in host_stats.items() if row.host_rejected] == ["spam"]
    assert (
        0
        < host_stats["fair0"].host_failure_rate
        < host_stats["unlucky"].host_failure_rate
        < 0.5
    )
    retained_counts = dict(
        rows_of(filter_by_quality(docs_df).groupBy("source").count())
    )
    assert retained_counts == {
        host: n_clean for host, (_, n_clean) in counts_by_host.items() if host != "spam"
    }


def test_clean_host_is_not_rejected_in_low_quality_corpus(spark):
    docs_df = create_docs_df(
        spark,
        [(n, "", f"host{n}") for n in range(30)] + [(99, generate_text(1), "clean")],
    )
    assert rows_of(filter_by_quality(docs_df), "doc_id") == [(99,)]


def test_filter_does_not_shuffle_text(spark, plain_shuffles, capsys):
    filtered_df = filter_by_quality(
        create_docs_df(
            spark,
            [
                (1, generate_text(1), "fair"),
                *[(n, "short", "spam") for n in range(2, 30)],
            ],
        )
    )
    assert rows_of(filtered_df, "doc_id") == [(1,)]
    assert "hashpartitioning" not in get_query_plan(filtered_df, capsys)


def test_fit_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(4, 16, 5000)).tolist(),
        strict=True,
    )
    prior = fit_prior(
        create_df(spark, host_stats, "n_rows long, host_failures long"), QualityRules()
    )
    assert prior == pytest.approx((0.2, 20), rel=0.1)


def test_extracts_host_from_url(spark):
    urls_df = create_df(
        spark,
        [("https://WWW.Shop.example:80/a?b",), ("not a url",), (None,)],
        "url string",
    )
    assert rows_of(urls_df.select(extract_url_host("url"))) == [
        (None,),
        (None,),
        ("shop.example",),
    ]


def test_filter_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark,
            [
                (None, generate_text(1)),
                (1, generate_text(2)),
                (1, generate_text(2)),
                (1, None),
            ],
        )
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows_of(filtered_df, "doc_id", "text") == [
        (None, generate_text(1)),
        (1, generate_text(2)),
        (1, generate_text(2)),
    ]
    assert_columns_preserved(filtered_df)
