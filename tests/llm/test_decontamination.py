import numpy as np

from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, create_df, get_query_plan, rows_of
from tillhouse.llm import decontamination as operator
from tillhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.queries import decontamination, read_table

BENCHMARK_ITEM = generate_text(100, 20)


def create_benchmark_df(spark, *texts):
    return create_df(spark, enumerate(texts), "item_id long, text string")


def test_query_matches_reference_sql(spark, on_each_corpus):
    on_each_corpus(
        lambda folder: assert_matches_sql(
            decontamination(spark, str(folder)), folder, "decontamination"
        )
    )


def test_contamination_requires_13_gram_match_and_5_percent_overlap(spark, capsys):
    texts = [
        generate_text(100, 12),
        f"{generate_text(100, 13)} {generate_text(1, 247)}",
        f"{generate_text(100, 13)} {generate_text(1, 248)}",
        None,
    ]
    docs = create_docs_from_texts(spark, texts)
    benchmark = create_benchmark_df(spark, BENCHMARK_ITEM)
    actual = rows_of(
        find_contamination(docs, benchmark), "doc_id", "n_hit", "contaminated"
    )
    assert actual == [(0, 0, False), (1, 13, True), (2, 13, False), (3, 0, False)]
    clean_df = drop_contaminated(docs, benchmark)
    assert rows_of(clean_df, "doc_id", "text") == [
        (0, texts[0]),
        (2, texts[2]),
        (3, None),
    ]
    plan = get_query_plan(clean_df, capsys)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_span_removal_uses_code_point_offsets(spark):
    docs = create_docs_from_texts(
        spark,
        [
            f"😀 é: {BENCHMARK_ITEM.upper().replace(' ', ', ')}! Go on; go on",
            "go online",
            None,
        ],
    )
    clean_df = remove_contaminated_spans(
        docs, create_benchmark_df(spark, BENCHMARK_ITEM, "GO-ON")
    )
    assert rows_of(clean_df, "doc_id", "text") == [
        (0, "😀 é: "),
        (1, "go online"),
        (2, None),
    ]


def test_sharded_benchmark_gives_same_result(spark, odd_corpus):
    docs, benchmark = (
        read_table(spark, str(odd_corpus), name) for name in ("documents", "benchmark")
    )
    docs = docs.union(docs)
    unsharded_df, sharded_df = (
        find_contamination(docs, benchmark, part_bytes=size).drop("text")
        for size in (10**6, 150)
    )
    assert sorted(map(str, sharded_df.collect())) == sorted(
        map(str, unsharded_df.collect())
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        operator, "word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    result_df = find_contamination(
        create_docs_from_texts(spark, [generate_text(1), BENCHMARK_ITEM]),
        create_benchmark_df(spark, generate_text(2), BENCHMARK_ITEM),
    )
    assert rows_of(result_df, "doc_id", "n_hit", "items") == [
        (0, 0, []),
        (1, 20, ["1"]),
    ]


def test_handles_edge_case_rows_and_long_text(spark):
    rows = [
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (1, "clean"),
        (1, "clean"),
        (2, f"{BENCHMARK_ITEM} x " * 20_000),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "contaminated", "n_hit"
    )
    clean_df = drop_contaminated(
        docs, create_benchmark_df(spark, BENCHMARK_ITEM, BENCHMARK_ITEM)
    )
    assert clean_df.dtypes == docs.dtypes
    assert rows_of(clean_df, "doc_id", "text") == rows[1:4]
    assert_columns_preserved(clean_df, "contaminated", "n_hit")
