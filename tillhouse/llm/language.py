"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by *binding* its letters: rotating each
vector by its position and multiplying them. A text is encoded by *bundling* (summing) its trigram vectors, and a
language prototype bundles the trigrams of all its training texts. The predicted language is the one whose prototype
has the highest cosine similarity to the text.

Trigrams are weighted by the square root of their count so that a few frequent ones do not dominate. Weights are
integers, which makes the prototypes independent of how the data is partitioned.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from tillhouse.llm.documents import pack_documents, unpack_documents, sanitize_text
from tillhouse.sources.scratch import materialize, create_scratch_folder

UNDETERMINED = "und"
MAX_MODEL_VALUES = 2**22
TEXTS_PER_CHUNK = 64
CHARS_PER_CHUNK = 2**19
TRIGRAMS_PER_CHUNK = 1024
WEIGHT_STEPS = 4
_LETTER_BITS = 21
_SPACE = ord(" ")


class TrigramProfile(NamedTuple):
    """Distinct trigrams and their counts. Each trigram packs three code points into one integer."""

    trigrams: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with sorted ``languages`` and one unit-length row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, training_df: DataFrame, dimensions: int = 2048) -> Self:
        """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

        Rows are not deduplicated. Trigram counts and vector sums are aggregated per language in Spark, and only the
        prototypes are collected to the driver. Raises ``ValueError`` if they would exceed ``MAX_MODEL_VALUES`` values.
        """
        if dimensions < 64 or dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8, and at least 64")
        texts_df = training_df.filter("lang IS NOT NULL").select(
            col("lang").cast("string"), sanitize_text()
        )
        partial_counts_df = texts_df.mapInArrow(
            _count_by_language, "lang string, trigram long, count long"
        )
        with create_scratch_folder(training_df.sparkSession) as folder:
            counts_df = partial_counts_df.groupBy("lang", "trigram").agg(
                F.sum("count").alias("count")
            )
            counts_df = materialize(counts_df, folder.new_path())
            if (
                num_languages := counts_df.select("lang").distinct().count()
            ) * dimensions > MAX_MODEL_VALUES:
                raise ValueError(
                    f"{num_languages} languages are too many for {dimensions} dimensions"
                )
            partial_sums_df = counts_df.mapInArrow(
                partial(_bundle_by_language, dimensions), "lang string, sum array<long>"
            )
            sums_df = (
                partial_sums_df.select("lang", posexplode("sum"))
                .groupBy("lang", "pos")
                .agg(F.sum("col").alias("value"))
            )
            table = sums_df.toArrow().sort_by(
                [("lang", "ascending"), ("pos", "ascending")]
            )
        return cls(
            table["lang"].unique().to_pylist(),
            _normalize_rows(table["value"].to_numpy().reshape(-1, dimensions)),
        )

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (cosine similarity, floored at 0), using only the ``text`` column.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty.
        Ties resolve to the first language in sort order.
        """
        broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
            (self.languages, self.prototypes)
        )

        @arrow_udf("lang string, score double")
        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                pred
                for chunk in _chunk_texts(texts)
                for pred in _predict_languages(chunk, *broadcast_model.value)
            ]
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        predictions_df = pack_documents(docs_df).withColumn(
            "best", predict_batch(sanitize_text("row.text"))
        )
        return unpack_documents(
            predictions_df, lang_pred=col("best.lang"), score=col("best.score")
        )


def build_trigram_profile(text: str) -> TrigramProfile:
    """Count the character trigrams of a text's lowercased words, padding each word with a space on both sides."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    code_points = np.where(np.char.isalpha(chars), chars.view("<u4"), _SPACE).astype(
        np.int64
    )
    trigrams = (
        code_points[:-2] << 2 * _LETTER_BITS
        | code_points[1:-1] << _LETTER_BITS
        | code_points[2:]
    )
    return TrigramProfile(
        *np.unique(trigrams[code_points[1:-1] != _SPACE], return_counts=True)
    )


def encode_letter(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's vector as packed bits, where 1 encodes -1. Hashing the code point supports any script."""
    return np.frombuffer(
        hashlib.shake_128(code_point.to_bytes(4)).digest(dimensions // 8), np.uint8
    )


def bundle_profiles(
    profiles: Sequence[TrigramProfile], dimensions: int, dtype: type = np.float32
) -> np.ndarray:
    """Return the weighted sum of trigram vectors, one row per profile. Shared trigrams are encoded only once."""
    rows = np.repeat(
        np.arange(len(profiles)), [len(profile.trigrams) for profile in profiles]
    )
    trigrams, columns = np.unique(
        np.concatenate([profile.trigrams for profile in profiles]), return_inverse=True
    )
    weights = np.rint(
        WEIGHT_STEPS * np.sqrt(np.concatenate([profile.counts for profile in profiles]))
    )
    sums = np.zeros((len(profiles), dimensions))
    for start in range(0, len(trigrams), TRIGRAMS_PER_CHUNK):
        bits = _bind_trigrams(
            trigrams[start : start + TRIGRAMS_PER_CHUNK], dimensions
        ).astype(dtype)
        in_chunk = (columns >= start) & (columns < start + len(bits))
        chunk_weights = np.zeros((len(profiles), len(bits)), dtype)
        chunk_weights[rows[in_chunk], columns[in_chunk] - start] = weights[in_chunk]
        sums += chunk_weights.sum(axis=1, keepdims=True) - 2 * (chunk_weights @ bits)
    return sums


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a row of bits, using XOR for multiplication and a one-byte rotation for permutation."""
    code_points = np.stack(
        [trigrams >> shift * _LETTER_BITS & 2**_LETTER_BITS - 1 for shift in range(3)]
    )
    letters = np.unique(code_points)
    vectors = np.stack(
        [encode_letter(letter, dimensions) for letter in letters.tolist()]
    )
    rotated = [
        np.roll(vectors, shift, axis=1)[np.searchsorted(letters, code_points[shift])]
        for shift in range(3)
    ]
    return np.unpackbits(rotated[0] ^ rotated[1] ^ rotated[2], axis=1)


def _predict_languages(
    texts: list[str], languages: list[str], prototypes: np.ndarray
) -> Iterator[tuple[str, float]]:
    profiles = [build_trigram_profile(text) for text in texts]
    similarity_matrix = np.round(
        _normalize_rows(bundle_profiles(profiles, prototypes.shape[1])) @ prototypes.T,
        9,
    )
    for profile, similarities in zip(profiles, similarity_matrix, strict=True):
        if languages and len(profile.trigrams):
            yield languages[similarities.argmax()], max(similarities.max(), 0.0)
        else:
            yield UNDETERMINED, 0.0


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(batches):
        for chunk in _chunk_texts(batch.column(1)):
            trigrams, counts = build_trigram_profile(" ".join(chunk))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "trigram": trigrams,
                    "count": counts,
                }
            )


def _bundle_by_language(
    dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(batches):
        (vector,) = bundle_profiles(
            [TrigramProfile(batch["trigram"].to_numpy(), batch["count"].to_numpy())],
            dimensions,
            np.float64,
        )
        yield pa.record_batch({"lang": [lang], "sum": [vector.astype(np.int64)]})


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split each record batch by the language in its first column."""
    for batch in batches:
        indices_by_lang = defaultdict(list)
        for index, lang in enumerate(batch.column(0).to_pylist()):
            indices_by_lang[lang].append(index)
        for lang, indices in indices_by_lang.items():
            yield lang, batch.take(indices)


def _chunk_texts(texts: pa.Array) -> Iterator[list[str]]:
    chunk, char_count = [], 0
    for text in texts:
        chunk.append(text.as_py())
        char_count += len(chunk[-1])
        if len(chunk) == TEXTS_PER_CHUNK or char_count >= CHARS_PER_CHUNK:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk
