"""Link 64-bit fingerprints within a small Hamming distance, using a grid range join on their segment popcounts.

Each fingerprint is split into 32 two-bit segments and embedded as the point whose coordinates are their popcounts.
Flipping a bit changes one coordinate by one, so Manhattan distance is a lower bound on Hamming distance.

Points within distance d differ in at most d coordinates. A single grid would have to search hundreds of thousands
of neighbouring cells, so there are 2**(d + 1) - 1 grids instead, each over about half of the coordinates. For any d
coordinates, at least one grid omits them all (Pagh, "CoveringLSH", 2016), and in that grid the two points share a
cell. Candidate pairs that pass the Manhattan bound are verified on their fingerprints, with no false negatives.

Wider segments would prune too little, because their popcounts concentrate around the mean. With two-bit segments at
distance 4, two unrelated fingerprints collide in some cell with a probability of 1 in 300,000.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.skew import salted_join
from tillhouse.session import get_parallelism
from tillhouse.sources.scratch import materialize

SEGMENTS = 32
MAX_DISTANCE = 7
BLOCK_POINTS = 512
LINKS_PER_CHUNK = 200_000
_LOW_BITS_MASK = 0x5555555555555555


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_POINTS
) -> DataFrame:
    """Return links (``first``, ``second``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and hold distinct ``fingerprint`` values. Each task links a point to the
    smallest one reachable from it instead of emitting all pairs. Cells with more than ``block_size`` points are
    split into blocks, with one tile per pair of blocks, so a skewed cell is spread across tasks.
    """
    masks = lit(build_grid_masks(max_distance)).cast("array<long>")
    # Repartition first: one file split holds millions of fingerprints, and each explodes into one row per grid.
    repartitioned = fingerprints.repartition(
        get_parallelism(fingerprints.sparkSession), "fingerprint"
    )
    points = repartitioned.select(
        "fingerprint", embed_fingerprint(col("fingerprint")).alias("point")
    )
    cell = xxhash64("mask", col("point").bitwiseAND(col("mask"))).alias("cell")
    cells = points.withColumn("mask", explode(masks)).select(cell, "fingerprint")
    # Recomputing the embedding after the shuffle is cheaper than shuffling it.
    tiles = (
        _assign_tiles(cells, block_size)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    tiles = tiles.select("tile", "fingerprint", embed_fingerprint(col("fingerprint")))

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _rebatch_by_tile(batches):
            yield _build_spanning_forest(*columns, max_distance)

    return tiles.mapInArrow(link_partition, "first long, second long")


def contract_links(links: DataFrame, chunk_size: int = LINKS_PER_CHUNK) -> DataFrame:
    """Reduce each chunk of ``chunk_size`` links to a spanning forest, preserving connectivity.

    The same group is found in many grids, so this shortens the paths that connected components has to traverse.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(*batch.to_pydict().values(), strict=True)
        )
        while chunk := list(islice(pairs, chunk_size)):
            nodes, node_indices = np.unique(
                np.array(chunk, np.int64).ravel(), return_inverse=True
            )
            _union_sets(
                root := np.arange(len(nodes)), node_indices[::2], node_indices[1::2]
            )
            yield _build_root_links(nodes, root)

    materialized = materialize(links)
    return materialized.coalesce(materialized.count() // chunk_size + 1).mapInArrow(
        contract_partition, links.schema
    )


def embed_fingerprint(fingerprint: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01 or 11), so Hamming distance equals Manhattan distance."""
    shifted = shiftrightunsigned(fingerprint, 1)
    either_set = fingerprint.bitwiseOR(shifted).bitwiseAND(_LOW_BITS_MASK)
    both_set = fingerprint.bitwiseAND(shifted).bitwiseAND(_LOW_BITS_MASK)
    return shiftleft(both_set, 1).bitwiseOR(either_set)


def build_grid_masks(max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the segments used as its coordinates.

    Grids and segments are labelled with vectors of d + 1 bits, and a grid includes the segments whose label has an
    odd dot product with its own. For any d labels, some nonzero vector is orthogonal to all of them.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE} bits")
    n_grids = 2 ** (max_distance + 1) - 1
    # A stride of 11 cycles through every label, and spreads the segments out when labels outnumber them.
    labels = [11 * segment % n_grids + 1 for segment in range(SEGMENTS)]
    masks = (
        sum(
            0b11 << 2 * segment
            for segment, label in enumerate(labels)
            if (label & grid).bit_count() % 2
        )
        for grid in range(1, n_grids + 1)
    )
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def _assign_tiles(cells: DataFrame, block_size: int) -> DataFrame:
    block_counts = cells.groupBy("cell").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_cells = materialize(block_counts.filter("blocks > 1"))
    block_id = pmod(xxhash64("fingerprint"), "blocks")
    other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), block_id)
    replicated = salted_join(cells, skewed_cells, ["cell"]).withColumn(
        "other", explode_outer(other_blocks)
    )
    tile = xxhash64("cell", least(block_id, "other"), greatest(block_id, "other"))
    return replicated.select(tile.alias("tile"), "fingerprint")


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield column arrays split on tile boundaries. The input batches must be sorted by tile."""
    remainder = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = np.hstack(
            [remainder, [column.to_numpy() for column in batch.columns]]
        )
        complete_tiles, remainder = np.hsplit(
            columns, [columns[0].searchsorted(columns[0, -1])]
        )
        yield complete_tiles
    yield remainder


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, points: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest by comparing all pairs in each tile, one row offset at a time, vectorized over tiles."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    rows = np.arange(len(tiles))
    tile_ends = tiles.searchsorted(tiles, "right")
    offset = 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        candidates = rows[
            _hamming_distance(points[rows], points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            _hamming_distance(
                fingerprints[candidates], fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        _union_sets(root, node_indices[matches], node_indices[matches + offset])
        offset += 1
    return _build_root_links(nodes, root)


def _build_root_links(nodes: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"first": nodes[is_non_root], "second": nodes[root][is_non_root]}
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair of nodes in place. On entry and exit, ``root`` maps each node to the smallest in its set."""
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root[:] = root[root]
