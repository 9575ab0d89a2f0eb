"""Exact substring deduplication, both across documents and within a single document.

Each text is split into chunks (lines or paragraphs), which are normalised (ASCII lowercased, whitespace collapsed)
and hashed. Chunks are grouped by digest across the corpus. The first occurrence of each is kept, and the rest are
removed at their original offsets.

A passage pasted into the middle of a line shares no line with its other copies, so *anchor windows* are also used
as chunks. They are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003): out of every ``anchor_gap``
consecutive windows of ``min_words`` words, take the one with the minimum hash. Selection depends only on content,
so all copies of a passage of ``min_words + anchor_gap - 1`` words (50 by default) share an anchor window regardless
of position. Such a passage is removed except for fewer than ``anchor_gap`` words at each end, or completely if it
consists of whole lines.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    struct,
    udf,
    when,
)

from tillhouse.llm.documents import (
    document_key,
    pack_documents,
    unpack_documents,
    sanitize_text,
)
from tillhouse.llm.windows import (
    code_points,
    find_true_runs,
    window_hashes,
    remove_spans,
    word_hashes,
)
from tillhouse.operators.ordered import OrderedGroups, first_row
from tillhouse.operators.skew import KeySample
from tillhouse.sources.scratch import materialize, create_scratch_folder

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n[ \t\r]*\n"
MIN_SLICE_ROWS = 100
TEXT_BATCH_SIZE = 512

# Digests are 96 bits, so the collision probability is only 1 in 100,000 even with 10**12 chunks.
_DIGEST_DTYPE = np.dtype(
    {"names": ["digest", "digest_rest"], "formats": ["<i8", "<i4"], "itemsize": 16}
)
_POSITION_COLUMNS = ("start", "end", "n_words")
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings: split on the ``separator`` regex, and add anchor windows unless ``anchor_gap`` is ``None``.

    Consecutive duplicate chunks are removed only if they total at least ``min_words`` words, so a short line that
    repeats by chance is kept.
    """

    separator: str = LINE_SEPARATOR
    min_words: int = 32
    anchor_gap: int | None = 19

    def of(self, text: str) -> tuple[bytes, np.ndarray]:
        """Return the digests of a text's chunks, and each chunk's start offset, end offset and word count."""
        words = text.encode().lower().split()
        chars = code_points(text)
        word_starts, word_ends = find_true_runs(
            (chars != 0x20) & ((chars < 0x09) | (chars > 0x0D))
        )
        split_offsets = [
            0,
            *(match.end() for match in re.finditer(self.separator, text)),
            len(text),
        ]
        boundaries = np.unique(word_starts.searchsorted(split_offsets))
        anchors = self._anchors(words)
        # Use a set so that an anchor window that is also a whole line is not flagged as its own duplicate.
        word_ranges = sorted(
            {
                *pairwise(boundaries.tolist()),
                *((start, start + self.min_words) for start in anchors),
            }
        )
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(b" ".join(words[start:end]))
                for start, end in word_ranges
            ]
        )
        start, end = np.array(word_ranges, int).reshape(-1, 2).T
        return digests, np.stack([word_starts[start], word_ends[end - 1], end - start])

    def _anchors(self, words: list[bytes]) -> list[int]:
        if self.anchor_gap is None or len(words) < self.min_words + self.anchor_gap - 1:
            return []
        hashes = window_hashes(word_hashes(words), self.min_words)
        # Break ties by position modulo the gap, so a long run of one word does not yield an anchor at every word.
        tiebreakers = np.arange(len(hashes), dtype=np.uint64) % self.anchor_gap
        ranks = hashes // (2 * self.anchor_gap) * self.anchor_gap + tiebreakers
        min_offsets = sliding_window_view(ranks, self.anchor_gap).argmin(axis=1)
        return np.unique(min_offsets + np.arange(len(min_offsets))).tolist()


def dedup_substrings(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``n_removed_chars``. No rows are dropped.

    Span ``start`` and ``end`` are code point offsets into the original text, aligned to word boundaries.
    Occurrences are ordered by ``rank`` (ascending, nulls first), then id, then offset. Null and empty texts have no
    chunks and are left unchanged. Duplicate rows count as one document at their minimum rank, and are not
    deduplicated against each other.
    """
    with create_scratch_folder(docs.sparkSession) as scratch:
        duplicates = _find_duplicate_occurrences(
            materialize(_chunk_occurrences(docs, config, rank), scratch.new_path())
        )
        duplicates_by_doc = duplicates.groupBy("document").agg(
            collect_list(array(*_POSITION_COLUMNS)).alias("repeats")
        )
        joined = pack_documents(docs).join(
            materialize(duplicates_by_doc), "document", "left"
        )

    @udf(f"text string, spans {_SPANS_SCHEMA}", useArrow=True)
    def remove_duplicates(
        text: str | None, duplicates: list[list[int]] | None
    ) -> tuple | None:
        spans = (
            _merge_duplicate_spans(text, duplicates, config.min_words)
            if duplicates
            else None
        )
        return (remove_spans(text, spans), spans) if spans else None

    spans = coalesce("cut.spans", array().cast(_SPANS_SCHEMA))
    return unpack_documents(
        joined.withColumn(
            "cut",
            remove_duplicates(
                when(isnotnull("repeats"), sanitize_text("row.text")), "repeats"
            ),
        ),
        text=coalesce("cut.text", "row.text"),
        removed_spans=spans,
        n_removed_chars=aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    )


def _chunk_occurrences(
    docs: DataFrame, config: ChunkingConfig, rank: Column | None
) -> DataFrame:
    """Return one row per chunk of each input row, with its rank (if given), document key, digest and position."""
    rank_cols = [] if rank is None else [rank.alias("rank")]
    texts = docs.select(*rank_cols, document_key(), sanitize_text().alias("text"))

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), TEXT_BATCH_SIZE):
                sub_batch = batch.slice(offset, TEXT_BATCH_SIZE)
                digests, positions = zip(
                    *(config.of(text.as_py()) for text in sub_batch["text"]),
                    strict=True,
                )
                doc_keys = sub_batch.drop_columns("text").take(
                    np.repeat(range(len(sub_batch)), [p.shape[1] for p in positions])
                )
                digests = np.frombuffer(b"".join(digests), _DIGEST_DTYPE)
                columns = [
                    *doc_keys.columns,
                    *(digests[name] for name in _DIGEST_DTYPE.names),
                    *np.hstack(positions).astype("i4"),
                ]
                yield pa.record_batch(
                    columns,
                    [*doc_keys.column_names, *_DIGEST_DTYPE.names, *_POSITION_COLUMNS],
                )

    chunk_schema = "digest long, digest_rest int, start int, end int, n_words int"
    return texts.mapInArrow(
        chunk_batches, f"{texts.drop('text').schema.toDDL()}, {chunk_schema}"
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest. Hot digests are split across tasks to avoid skew."""
    order_by = [
        name for name in ("rank", "document", "start") if name in occurrences.columns
    ]
    groups = OrderedGroups(
        _DIGEST_DTYPE.names, order_by, KeySample(occurrences, MIN_SLICE_ROWS)
    )
    ranked = groups.scan(occurrences, earliest=first_row("document", "start"))
    return ranked.filter(col("earliest") != struct("document", "start"))


def _merge_duplicate_spans(
    text: str, duplicates: list[list[int]], min_words: int
) -> list[tuple[int, int]]:
    """Merge duplicate chunks that overlap or are separated only by whitespace, and drop spans under ``min_words``."""
    merged = []
    for start, end, n_words in sorted(set(map(tuple, duplicates))):
        if merged and not text[merged[-1][1] : start].strip(string.whitespace):
            prev_start, prev_end, prev_n_words = merged.pop()
            start, end, n_words = prev_start, max(prev_end, end), prev_n_words + n_words
        merged.append((start, end, n_words))
    # Words are double-counted only in overlaps with an anchor window, which meets the threshold on its own.
    return [(start, end) for start, end, n_words in merged if n_words >= min_words]
