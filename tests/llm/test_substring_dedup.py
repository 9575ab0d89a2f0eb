import re

from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import rows_of
from tillhouse.llm.queries import substring_dedup
from tillhouse.llm.substring_dedup import (
    PARAGRAPH_SEPARATOR,
    ChunkingConfig,
    dedup_substrings,
)


def test_query_finds_all_fifty_word_duplicates_and_removes_only_reported_spans(
    spark, on_each_corpus
):
    def check(corpus_dir):
        texts = {
            row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")
        }
        results = rows_of(substring_dedup(spark, str(corpus_dir)))
        assert [row[0] for row in results] == sorted(texts)
        seen_passages, seen_words = set(), set()
        for doc_id, has_repeats, n_removed, serialized_spans, deduped_text in results:
            text = texts[doc_id] or ""
            removed_offsets = {
                i
                for start, end in re.findall(r"(\d+):(\d+)", serialized_spans)
                for i in range(int(start), int(end))
            }
            assert (has_repeats, n_removed) == (
                bool(removed_offsets),
                len(removed_offsets),
            )
            assert deduped_text == (
                texts[doc_id]
                and "".join(
                    char for i, char in enumerate(text) if i not in removed_offsets
                )
            )
            words = split_words(ascii_lower(text))
            is_removed = [
                word.start() in removed_offsets
                for word in re.finditer(r"[^\x20\x09-\x0D]+", text)
            ]
            for i, word in enumerate(words):
                passage = " ".join(words[i : i + 50])
                assert word in seen_words or not is_removed[i]
                if i + 50 <= len(words) and passage in seen_passages:
                    assert (
                        sum(is_removed[i : i + 50]) >= 32
                        or len(set(words[i : i + 50])) < 19
                    )
                seen_words.add(word)
                seen_passages.add(passage)

    on_each_corpus(check)


def test_line_level_dedup_matches_brute_force(spark, either_way):
    lines = ["Same  Line", "same line\r", "ÉCOLE", "école", "other", " "]
    texts = [
        f"own {n}\n{lines[n % 6]}\nmine {n}\n{lines[n % 5]}" for n in range(150)
    ] + EDGE_CASE_TEXTS
    seen, expected = set(), []
    for text in texts:
        deduped_lines = []
        for line in (text or "").split("\n"):
            key = " ".join(split_words(ascii_lower(line)))
            deduped_lines.append(
                re.sub(r"\S.*\S", "", line) if key and key in seen else line
            )
            seen.add(key)
        expected.append(text and "\n".join(deduped_lines))
    deduped_df = dedup_substrings(
        create_docs_from_texts(spark, texts),
        ChunkingConfig(min_words=1, anchor_gap=None),
    )
    assert rows_of(deduped_df, "doc_id", "text") == list(enumerate(expected))


def test_removes_inline_duplicate_passage_and_preserves_surrounding_words(spark):
    passage = generate_text(0, 51)
    texts = [
        f"{generate_text(n, n)} {passage} {generate_text(100 + n)}\nA short line of all."
        for n in range(1, 30)
    ]
    deduped_texts = [
        text
        for _, text in rows_of(
            dedup_substrings(create_docs_from_texts(spark, texts)), "doc_id", "text"
        )
    ]
    assert deduped_texts[0] == texts[0]
    for n, (before, after) in enumerate(
        zip(texts[1:], deduped_texts[1:], strict=True), 2
    ):
        assert after.startswith(generate_text(n, n)) and after.endswith(
            f"{generate_text(100 + n)}\nA short line of all."
        )
        assert len(after.split()) <= len(before.split()) - 32


def test_keeps_best_ranked_copy_of_duplicate_paragraph(spark):
    docs_df = create_docs_df(
        spark,
        [
            (1, "é one\ntwo\n\nown", "web"),
            (2, "first\n \né One two", "book"),
            (3, "two", "web"),
        ],
    )
    deduped_df = dedup_substrings(
        docs_df,
        ChunkingConfig(PARAGRAPH_SEPARATOR, min_words=1, anchor_gap=None),
        rank=col("source"),
    )
    assert rows_of(deduped_df, "doc_id", "text", "removed_spans") == [
        (1, "\n\nown", [{"start": 0, "end": 9}]),
        (2, "first\n \né One two", []),
        (3, "two", []),
    ]


def test_dedup_handles_edge_case_rows_and_long_text(spark):
    rows = [
        (None, generate_text(1)),
        (0, generate_text(1)),
        (1, generate_text(2)),
        (1, generate_text(2)),
        (2, "again " * 300_000),
    ]
    deduped_df = dedup_substrings(
        with_conflicting_columns(create_docs_df(spark, rows), "removed_spans")
    )
    *short_rows, (_, deduped_long_text) = rows_of(deduped_df, "doc_id", "text")
    assert short_rows == [
        (None, generate_text(1)),
        (0, ""),
        (1, generate_text(2)),
        (1, generate_text(2)),
    ]
    assert 0 < len(deduped_long_text.split()) < 50
    assert_columns_preserved(deduped_df)
