import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, patch_to_fail_once, rows_of
from tillhouse.llm.line_dedup import dedup_lines, dedup_new_lines
from tillhouse.llm.line_runs import LineRunStore
from tillhouse.llm.queries import line_dedup
from tillhouse.plans.drills import PlannedStop
from tillhouse.sources.storage import Location

COMMON_LINE = "exactly twenty chärs"


def test_query_matches_reference_sql(spark, on_each_corpus):
    on_each_corpus(
        lambda folder: assert_matches_sql(
            line_dedup(spark, str(folder)), folder, "line_dedup"
        )
    )


@pytest.mark.parametrize("batches", [1, 6])
def test_keeps_common_line_in_highest_id_document_regardless_of_batching(
    spark, batches
):
    short_line = COMMON_LINE[1:]
    rare_line = "a line of only two documents"
    cases = [
        (f"{COMMON_LINE}\n{short_line}\n{COMMON_LINE}\n", f"{short_line}\n"),
        (
            f"\t{COMMON_LINE.capitalize()} \r\n{short_line}\n{rare_line}\n{rare_line}",
            f"{short_line}\n{rare_line}\n{rare_line}",
        ),
        (COMMON_LINE, ""),
        (f"{rare_line}\n{short_line}", f"{rare_line}\n{short_line}"),
        (f"{COMMON_LINE}\n{COMMON_LINE}", f"{COMMON_LINE}\n{COMMON_LINE}"),
        (COMMON_LINE.upper(), COMMON_LINE.upper()),
        (None, None),
    ]
    texts, expected = zip(*cases, strict=True)
    assert rows_of(
        dedup_lines(create_docs_from_texts(spark, texts), batches=batches),
        "doc_id",
        "text",
    ) == list(enumerate(expected))


def test_handles_edge_case_rows_and_long_text(spark):
    single_doc_line = "only in the repeated row"
    rows = [
        (None, COMMON_LINE),
        *[(1, f"{single_doc_line}\n{COMMON_LINE}")] * 3,
        (2, f"{COMMON_LINE}\nx\n" * 100_000),
        (3, COMMON_LINE),
        (3, "y"),
    ]
    deduped_df = dedup_lines(
        with_conflicting_columns(create_docs_df(spark, rows), "n_lines")
    )
    expected = [
        (None, "", 1),
        *[(1, single_doc_line, 1)] * 3,
        (2, "x\n" * 100_000, 100_000),
        (3, COMMON_LINE, 0),
        (3, "y", 0),
    ]
    assert rows_of(deduped_df, "doc_id", "text", "n_dropped") == expected
    assert_columns_preserved(deduped_df)


def test_run_store_compacts_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    folder = str(tmp_path / "Zoé's 100% runs")

    def process_batch(store: LineRunStore, day: int) -> list[tuple]:
        docs = create_docs_df(
            spark,
            [(day, "\n".join(f"this line is new on day {n}" for n in range(day + 1)))],
        )
        return rows_of(dedup_new_lines(docs, store, f"day {day}"), "text")

    store = LineRunStore(spark, folder, buckets=2)
    for day, expected_levels in enumerate([[0], [0, 0], [1, 0], [1, 0, 0], [2, 0]]):
        assert process_batch(store, day) == [(f"this line is new on day {day}",)]
        assert store.levels == expected_levels
    assert len(list(tmp_path.glob("*/run-*"))) == 2
    with patch_to_fail_once(Location, "write_json"), pytest.raises(PlannedStop):
        process_batch(store, 5)
    for day in (5, 5, 2):
        assert process_batch(LineRunStore(spark, folder), day) == [
            (f"this line is new on day {day}",)
        ]
    assert spark.sql("SHOW TABLES LIKE 'line_run_*'").isEmpty()


def test_batch_anti_join_does_not_shuffle_stored_runs(
    spark, tmp_path, plain_shuffles, capsys, monkeypatch
):
    store = LineRunStore(spark, str(tmp_path), runs_per_level=3)
    for day in range(2):
        dedup_new_lines(create_docs_from_texts(spark, [COMMON_LINE]), store, str(day))
    original_write = LineRunStore._write
    monkeypatch.setattr(
        LineRunStore,
        "_write",
        lambda self, hashes: hashes.explain() or original_write(self, hashes),
    )
    dedup_new_lines(create_docs_from_texts(spark, [COMMON_LINE]), store, "last")
    plan = capsys.readouterr().out
    assert (
        plan.count("SortMergeJoin"),
        plan.count("LeftAnti"),
        plan.count("Exchange"),
    ) == (2, 2, 1)
