"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash index. Every document n-gram is looked up in the index, and
each match is verified against the benchmark text, so hash collisions cannot cause false positives. Words are runs
of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.

The benchmark's size is checked before broadcasting. Up to ``part_bytes``, it needs one pass over the documents and
no shuffle. A larger benchmark is processed in chunks, with the same result.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    udf,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.documents import (
    pack_documents,
    pack_passthrough_columns,
    unpack_documents,
    sanitize_text,
)
from tillhouse.llm.groups import with_running_sums
from tillhouse.llm.windows import (
    code_points,
    find_true_runs,
    window_hashes,
    remove_spans,
    word_hashes,
)
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# A benchmark chunk uses about seven times its own size in memory in each Python worker.
PART_BYTES = 16 << 20
BYTES_PER_ITEM = 64
SLOTS_PER_WINDOW = 8

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SPAN_TYPE = pa.struct(
    {name: pa.int32() for name in ("start", "end", "first_word", "n_words")}
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A document word
    is matched if it falls within any occurrence of a benchmark n-gram. The added columns are:

    * ``n_words`` and ``n_hit``: the total and matched word counts;
    * ``hit_spans``: runs of matched words, as ``start`` and ``end`` in code points, ``first_word`` and ``n_words``;
    * ``items``: distinct ids of the matched items, as sorted strings; items with a null id match but are not listed;
    * ``contaminated``: whether at least one word, and at least ``min_hit_percent`` percent of the words, matched.

    Null text in either input has no words. Items without words and duplicate items do not affect the result.
    """
    *earlier_chunks, last_chunk = _split_benchmark(benchmark, part_bytes)
    packed_docs = pack_documents(docs).withColumn(
        "earlier", lit(None).cast(from_arrow_type(pa.list_(_MATCH_RESULT_TYPE)))
    )
    if earlier_chunks:
        chunk_results = (
            packed_docs.select(
                "document", _match_benchmark_items(chunk, window_words).alias("found")
            )
            for chunk in earlier_chunks
        )
        matches = union_all(
            materialize(result.where("size(found.spans) > 0"))
            for result in chunk_results
        )
        prior_matches = matches.groupBy("document").agg(
            collect_set("found").alias("earlier")
        )
        packed_docs = pack_documents(docs).join(prior_matches, "document", "left")
    n_words = col("found.n_words")
    n_hit = aggregate(
        "found.spans.n_words",
        lit(0).cast("long"),
        lambda acc, word_count: acc + word_count,
    )
    return unpack_documents(
        packed_docs.withColumn(
            "found", _match_benchmark_items(last_chunk, window_words)
        ),
        n_words=n_words,
        n_hit=n_hit,
        hit_spans=col("found.spans"),
        items=col("found.items"),
        contaminated=(n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged. ``options`` are passed to ``find_contamination``."""
    clean_docs = find_contamination(
        pack_passthrough_columns(docs), benchmark, **options
    ).where("NOT contaminated")
    return unpack_documents(clean_docs, text=col("text"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return all rows of ``docs`` with matched spans removed from ``text``, regardless of the match percentage."""

    @udf("string", useArrow=True)
    def remove_spans_udf(
        text: str | None, starts: list[int], ends: list[int]
    ) -> str | None:
        return text and remove_spans(text, zip(starts, ends, strict=True))

    cleaned_text = remove_spans_udf(
        when(col("n_hit") > 0, sanitize_text()), "hit_spans.start", "hit_spans.end"
    )
    return unpack_documents(
        find_contamination(pack_passthrough_columns(docs), benchmark, **options),
        text=coalesce(cleaned_text, "text"),
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the distinct items into one or more chunks, each exceeding ``part_bytes`` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    item_bytes = (
        octet_length("text")
        + coalesce(octet_length("item_id"), lit(0))
        + BYTES_PER_ITEM
    )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items]
    items_with_offsets = materialize(
        with_running_sums(items, [], ["item_id", "text"], through=item_bytes)
    )
    chunk_filters = (
        col("through").between(offset + 1, offset + part_bytes)
        for offset in range(0, total_bytes, part_bytes)
    )
    return [
        items_with_offsets.where(in_chunk).drop("through") for in_chunk in chunk_filters
    ]


def _match_benchmark_items(items: DataFrame, window_words: int) -> Column:
    """Build a column that matches a packed document against ``items`` and merges in its ``earlier`` matches."""
    # Broadcasts pickle classes by reference, so send the index's fields as a plain tuple.
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        tuple(_NgramIndex.of(items.collect(), window_words))
    )

    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def match_texts_udf(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        index = _NgramIndex(*broadcast_index.value)
        rows = zip(texts, prior_matches.to_pylist(), strict=True)
        return pa.array(
            [_match_text(text.as_py(), index, matches or []) for text, matches in rows],
            _MATCH_RESULT_TYPE,
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter and again for the projection.
    return match_texts_udf.asNondeterministic()(sanitize_text("row.text"), "earlier")


class _NgramIndex(NamedTuple):
    """Index of benchmark n-grams, sorted by hash. Each entry stores a byte range in ``text`` and its source item."""

    item_ids: list[str | None]
    text: bytes
    widths: set[int]
    hashes: np.ndarray
    start_end_owner: np.ndarray
    occupied_slots: np.ndarray

    @classmethod
    def of(cls, items: Sequence[tuple[str | None, str]], window_words: int) -> Self:
        text, widths = bytearray(), set()
        hashes = [np.empty(0, np.uint64)]
        locations = [np.empty((0, 3), np.int32)]
        for item_index, (_, item_text) in enumerate(items):
            if words := _tokenize(item_text):
                widths.add(width := min(window_words, len(words)))
                offsets = np.cumsum(
                    [len(text), *(len(word) + 1 for word in words)], dtype=np.int32
                )
                starts = offsets[:-width]
                hashes.append(window_hashes(word_hashes(words), width))
                locations.append(
                    np.column_stack(
                        [starts, offsets[width:] - 1, np.full_like(starts, item_index)]
                    )
                )
                text += b" ".join(words) + b" "
        hashes = np.concatenate(hashes)
        sort_order = hashes.argsort()
        occupied_slots = np.zeros(SLOTS_PER_WINDOW * len(hashes) + 1, bool)
        occupied_slots[hashes % len(occupied_slots)] = True
        item_ids = [item_id for item_id, _ in items]
        return cls(
            item_ids,
            bytes(text),
            widths,
            hashes[sort_order],
            np.concatenate(locations)[sort_order],
            occupied_slots,
        )

    def candidates(self, words: list[bytes]) -> Iterator[tuple[slice, slice]]:
        """Yield (word slice, index entry slice) for each n-gram of ``words`` whose hash is in the index."""
        hashed_words = word_hashes(words)
        for width in self.widths:
            hashes = window_hashes(hashed_words, width)
            starts = np.flatnonzero(
                self.occupied_slots[hashes % len(self.occupied_slots)]
            )
            entry_starts, entry_ends = (
                self.hashes.searchsorted(hashes[starts], side)
                for side in ("left", "right")
            )
            for start, entry_start, entry_end in np.column_stack(
                [starts, entry_starts, entry_ends]
            )[entry_starts < entry_ends].tolist():
                yield slice(start, start + width), slice(entry_start, entry_end)

    def owners(self, ngram: bytes, entries: slice) -> set[str | None]:
        """Return the item ids of the ``entries`` that match ``ngram`` exactly, ruling out hash collisions."""
        locations = self.start_end_owner[entries].tolist()
        return {
            self.item_ids[item_index]
            for start, end, item_index in locations
            if self.text[start:end] == ngram
        }


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _match_text(text: str, index: _NgramIndex, prior_matches: list[dict]) -> dict:
    words = _tokenize(text)
    match_mask = np.zeros(len(words), bool)
    item_ids = set()
    match_cache = {}
    for word_slice, entries in index.candidates(words):
        ngram = b" ".join(words[word_slice])
        if ngram not in match_cache:
            matched_ids = index.owners(ngram, entries)
            match_cache[ngram] = bool(matched_ids)
            item_ids |= matched_ids
        match_mask[word_slice] |= match_cache[ngram]
    for prior_match in prior_matches:
        item_ids.update(prior_match["items"])
        for span in prior_match["spans"]:
            match_mask[span["first_word"] : span["first_word"] + span["n_words"]] = True
    return {
        "n_words": len(words),
        "spans": _get_matched_spans(text, match_mask) if match_mask.any() else [],
        "items": sorted(item_ids - {None}),
    }


def _get_matched_spans(
    text: str, match_mask: np.ndarray
) -> list[tuple[int, int, int, int]]:
    starts, ends = find_true_runs(
        np.frombuffer(_NORMALIZATION_TABLE, np.uint8)[
            np.minimum(code_points(text), 128)
        ]
        != ord(" ")
    )
    return [
        (starts[run_start], ends[run_end - 1], run_start, run_end - run_start)
        for run_start, run_end in zip(*find_true_runs(match_mask), strict=True)
    ]
