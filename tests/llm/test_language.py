import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr, substring, substring_index

from tests.llm.corpora import (
    assert_columns_preserved,
    create_docs_df,
    create_docs_from_texts,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of
from tillhouse.llm.language import (
    WEIGHT_STEPS,
    LanguageModel,
    bundle_profiles,
    encode_letter,
    build_trigram_profile,
)
from tillhouse.llm.queries import language_id, read_table

LABELLED_SCHEMA = "text string, lang string"


def test_query_predicts_every_document_and_is_accurate_on_holdout_set(
    spark, data_dir, on_each_corpus
):
    def check(folder):
        docs = {row["doc_id"]: row for row in read_rows(folder, "documents")}
        predictions = rows_of(language_id(spark, str(folder)))
        assert [row[0] for row in predictions] == sorted(docs)
        for doc_id, held_out, lang, score in predictions:
            assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
            assert (lang != "und") == any(map(str.isalpha, docs[doc_id]["text"] or ""))
            assert 0 <= score <= 1
        if folder.parent == data_dir:
            assert (
                np.mean(
                    [
                        lang == docs[doc_id]["lang"]
                        for doc_id, held_out, lang, _ in predictions
                        if held_out
                    ]
                )
                > 0.97
            )

    on_each_corpus(check)


def test_bundling_equals_sum_of_products_of_rotated_letter_vectors():
    def encode_rotated(letter: str, rotations: int) -> np.ndarray:
        return np.roll(
            1 - 2 * np.unpackbits(encode_letter(ord(letter), 64)).astype(int),
            8 * rotations,
        )

    texts = [generate_text(1, 900), "Ärger 𝒳 汉字 a a a", ""]
    expected = np.zeros((len(texts), 64))
    for row, text in zip(expected, texts, strict=True):
        padded = [f" {word} " for word in text.lower().split()]
        for (a, b, c), count in Counter(
            word[i : i + 3] for word in padded for i in range(len(word) - 2)
        ).items():
            row += (
                round(WEIGHT_STEPS * count**0.5)
                * encode_rotated(a, 2)
                * encode_rotated(b, 1)
                * encode_rotated(c, 0)
            )
    assert (
        bundle_profiles([build_trigram_profile(text) for text in texts], 64) == expected
    ).all()


def test_model_is_accurate_on_five_word_snippets_and_independent_of_partitioning(
    spark, data_dir
):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents")
    train_df = docs.filter("doc_id < 700")
    model = LanguageModel.fit(train_df)
    snippets_df = docs.filter("doc_id >= 700").withColumn(
        "text", substring_index(substring("text", 300, 99), " ", 5)
    )
    accuracy = (
        model.predict(snippets_df.filter("length(text) > 15"))
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
    )
    assert accuracy > 0.9
    assert (
        LanguageModel.fit(train_df.repartition(5)).prototypes == model.prototypes
    ).all()


def test_prediction_uses_full_text_and_supports_non_latin_scripts(spark):
    rng = random.Random(3)
    greek, cyrillic = (
        "".join(rng.choices(letters, k=3000)) for letters in ("αβγδεζη ", "абвгдеж ")
    )
    model = LanguageModel.fit(
        create_df(
            spark,
            [(greek, "el"), (cyrillic, "ru"), (greek, None), (None, "xx")],
            LABELLED_SCHEMA,
        )
    )
    predictions_df = model.predict(
        create_docs_from_texts(
            spark, [greek * 10 + cyrillic * 400, greek.upper(), "1 + 1", None]
        )
    )
    assert model.languages == ["el", "ru"]
    assert rows_of(predictions_df, "doc_id", "lang_pred") == [
        (0, "ru"),
        (1, "el"),
        (2, "und"),
        (3, "und"),
    ]


def test_breaks_ties_alphabetically_and_handles_edge_case_rows(spark):
    model = LanguageModel.fit(
        create_df(spark, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA)
    )
    predictions_df = model.predict(
        with_conflicting_columns(
            create_docs_df(spark, [(None, "same text")] * 2), "score"
        )
    )
    assert (
        rows_of(predictions_df, "doc_id", "lang_pred", "score")
        == [(None, "a", 1.0)] * 2
    )
    assert_columns_preserved(predictions_df)


def test_predicts_undetermined_without_training_labels(spark):
    model = LanguageModel.fit(create_df(spark, [("words", None)], LABELLED_SCHEMA))
    assert rows_of(
        model.predict(create_docs_from_texts(spark, ["words"])), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_fit_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many"):
        LanguageModel.fit(spark.range(3000).selectExpr("'word' AS text", "id AS lang"))
