import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows_of
from tillhouse.llm.queries import read_table
from tillhouse.sources.scratch import materialize


def test_mix_contains_only_input_documents_with_contiguous_positions(
    spark, on_each_corpus
):
    def check(folder):
        source_by_id = {
            row["doc_id"]: row["source"] for row in read_rows(folder, "documents")
        }
        mix_df = corpus_pipeline.run(spark, str(folder))
        assert mix_df.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            "epoch",
            "position",
        ]
        word_offset = 0
        for position, doc_id, source, text, n_chars in rows_of(
            mix_df, "position", "doc_id", "source", "text", "n_chars"
        ):
            assert (position, source, n_chars) == (
                word_offset,
                source_by_id[doc_id],
                len(text),
            )
            word_offset += len(text.split())
        assert (word_offset > 0) == bool(source_by_id)

    on_each_corpus(check)


def test_each_stage_removes_expected_content_and_preserves_columns(spark, tmp_path):
    footer = "\nA footer that many pages share."
    benchmark_item = generate_text(100, 20)
    texts = {
        1: generate_text(1),
        2: "too short",
        3: None,
        4: generate_text(4) + footer,
        5: generate_text(5) + footer,
        6: generate_text(6) + footer,
        7: generate_text(7, 3000),
        8: generate_text(7, 3000) + " more",
        9: f"{generate_text(9)} {benchmark_item}",
        None: generate_text(10),
    }
    rows = [
        (doc_id, text, None, "web") for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    folder = str(write_corpus(tmp_path, rows, [(1, benchmark_item)], []))
    result_columns = ("n_lines", "n_dropped", "n_words", "contaminated")
    docs = with_conflicting_columns(
        read_table(spark, folder, "documents"), *result_columns
    )
    input_dtypes = docs.dtypes
    expected_changes = [
        {2: None, 3: None},
        {4: generate_text(4), 5: generate_text(5)},
        {8: None},
        {9: None},
        {},
    ]
    for (name, stage), stage_changes in zip(
        corpus_pipeline.STAGES, expected_changes, strict=True
    ):
        docs = materialize(stage(spark, docs, folder))
        texts = {
            doc_id: text for doc_id, text in (texts | stage_changes).items() if text
        }
        assert dict(rows_of(docs, "doc_id", "text")) == texts, name
        assert docs.dtypes[: len(input_dtypes)] == input_dtypes
    assert docs.count() == len(texts)
    assert_columns_preserved(docs, *result_columns)
