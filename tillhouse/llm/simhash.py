"""Detect near-duplicate documents with SimHash (Charikar, 2002).

Fingerprints are deduplicated first, so any number of identical documents adds only one point to the search. The
distinct fingerprints are linked by ``popcount_grid`` and then grouped into connected components.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.llm.documents import (
    document_key,
    pack_documents,
    unpack_documents,
    sanitize_text,
)
from tillhouse.llm.groups import join_groups
from tillhouse.llm.popcount_grid import contract_links, find_near_duplicate_links
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import KeySample, salted_join
from tillhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
MIN_SLICE_ROWS = 100


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, signed ``fingerprint``, ``component_id`` and ``component_size`` (in rows) per input row.

    Fingerprints within Hamming distance ``max_distance`` are linked. A connected component's id is its smallest
    ``doc_id``, and is null only if all its ids are. Texts without words have fingerprint 0 and are linked like any
    other.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    with_roots = materialize(_with_component_root(fingerprints, max_distance))
    components = materialize(
        with_roots.groupBy("root").agg(
            _canonical_document(), count("*").alias("n_rows")
        )
    )
    return join_groups(with_roots, components, "root", spread_by="document").selectExpr(
        "document.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "n_rows AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per ``find_near_duplicates`` component: the one whose ``doc_id`` is the component id.

    Ties between rows with the same id and text are broken deterministically.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    canonical_keys = (
        _with_component_root(fingerprints, max_distance)
        .groupBy("root")
        .agg(_canonical_document())
        .selectExpr("keeper AS document")
    )
    row_counts = materialize(
        fingerprints.groupBy("document")
        .count()
        .join(canonical_keys, "document", "left_semi")
    )
    packed = pack_documents(docs)
    deduplicated = packed.join(row_counts.filter("count = 1"), "document", "left_semi")
    if not (duplicate_keys := row_counts.filter("count > 1")).isEmpty():
        min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            packed.join(duplicate_keys, "document", "left_semi")
            .groupBy("document")
            .agg(min_hash_row)
        )
    return unpack_documents(deduplicated)


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of a text's shingles, including duplicates.

    Text is split on ASCII whitespace and only A-Z is lowercased. Fewer than ``shingle_words`` words form one shingle.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash_udf(text.cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            document_key(),
            simhash_fingerprint(sanitize_text(), shingle_words).alias("fingerprint"),
        )
    )


def _with_component_root(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint in each row's component. The join salts skewed fingerprints."""
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    roots = connected_components(
        contract_links(find_near_duplicate_links(distinct_fingerprints, max_distance)),
        "first",
        "second",
    )
    sample = KeySample(fingerprints, MIN_SLICE_ROWS)
    with_roots = salted_join(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        sample=sample,
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _canonical_document() -> Column:
    """Select the smallest document key in a group, ordering null ids last."""
    return F.min(struct(isnull("document.doc_id").alias("lacks_id"), "document"))[
        "document"
    ].alias("keeper")
