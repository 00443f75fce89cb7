"""SimHash near-duplicate clustering, using a grid range join on per-segment bit counts.

Each fingerprint is split into segments whose popcounts form a *point*. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Points are joined on the cells of shifted grids. Candidate
pairs within a cell are pruned by that bound, then verified against the full fingerprints.

Edge cases: null or blank text has fingerprint zero, and text shorter than a shingle is treated as
one shingle. Long texts are not truncated. Duplicate input rows yield duplicate output rows. A row
with a null id joins a group but never supplies its `component_id`. Empty input yields empty output.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count, islice, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from earshot.llm.arrays import run_offsets
from earshot.llm.corpus import map_texts, apply_preserving_columns
from earshot.operators.graphs import connected_components
from earshot.operators.joins import materialize_lookup, join_summary
from earshot.workspace import eager_checkpoint

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_ROW_COST_IN_COMPARISONS = 200


@dataclass(frozen=True)
class SimHashDedup:
    """Matches documents whose fingerprints are within Hamming distance `max_distance`.

    Fingerprints are built from shingles of `shingle_words` words, after ASCII lowercasing. Segments
    are `segment_bits` bits wide, and a cell with more than `lane_size` points is split across
    tasks. These last two settings only affect performance.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2
    lane_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8, 16, 32)
            or not 0 <= self.max_distance < _BITS
        ):
            raise ValueError(
                "segments must divide the 64 bits, and the distance be less than 64"
            )

    def fingerprints(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and a signed 64-bit `fingerprint` for each row."""
        shingle_words = self.shingle_words

        def compute_fingerprints(texts: pa.Array) -> dict:
            digests = (
                _fingerprint(text or b"", shingle_words)
                for text in texts.cast("binary").to_pylist()
            )
            return {"fingerprint": np.frombuffer(b"".join(digests), "<i8")}

        return map_texts(documents, compute_fingerprints, "fingerprint bigint")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `fingerprint` and `component_id` (the group's minimum id) per row."""
        return self.components(self.fingerprints(documents))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the rows with the minimum id in each group, plus any rows with a null id."""
        is_canonical = F.max(col("doc_id") == col("component_id")).alias("leads")
        duplicates = (
            self.groups(documents)
            .groupBy("doc_id")
            .agg(is_canonical)
            .filter(~col("leads"))
        )
        duplicates = materialize_lookup(duplicates.select("doc_id"))
        return apply_preserving_columns(
            documents, lambda df: df.join(duplicates, "doc_id", "left_anti")
        )

    def components(self, fingerprints: DataFrame) -> DataFrame:
        """Add the `component_id` to rows of `doc_id` and `fingerprint`."""
        fingerprints = eager_checkpoint(fingerprints.select("doc_id", "fingerprint"))
        vertices = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id")
        )
        vertices = eager_checkpoint(vertices)
        assignments = connected_components(self.links(vertices)).toDF(
            "fingerprint", "component"
        )
        members = assignments.join(vertices, "fingerprint")
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labelled_vertices = vertices.join(
            join_summary(assignments, component_ids, "component"), "fingerprint", "left"
        )
        component_id = coalesce("component_id", "first_id").alias("component_id")
        result = join_summary(fingerprints, labelled_vertices, "fingerprint")
        return result.select("doc_id", "fingerprint", component_id)

    def links(self, distinct_fingerprints: DataFrame) -> DataFrame:
        """Return `src`, `dst` edges with the same connected components as all near-duplicate pairs.

        Each task reduces its verified pairs to a spanning forest, so the edge count stays linear
        for dense groups.
        """
        grids = _select_grids(
            distinct_fingerprints.count(), self.max_distance, self.segment_bits
        )
        cell_keys = [
            xxhash64(lit(grid_mask), col("point").bitwiseAND(grid_mask))
            for grid_mask in grids
        ]
        points = distinct_fingerprints.select(
            "fingerprint", _encode_segment_counts(self.segment_bits).alias("point")
        )
        tiles = _assign_tiles(
            points.withColumn("cell", explode(array(*cell_keys))), self.lane_size
        )
        max_distance = self.max_distance
        return (
            tiles.repartition("tile")
            .sortWithinPartitions("tile", "fingerprint")
            .mapInArrow(
                lambda batches: _link_tiles(batches, max_distance),
                "src bigint, dst bigint",
            )
        )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash (bitwise majority of the shingle hashes) as eight little-endian bytes."""
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _encode_segment_counts(segment_bits: int) -> Column:
    """Encode each fingerprint segment's popcount in unary, filling from the low bits.

    The Manhattan distance between two points then equals the Hamming distance between their codes,
    and each bit indicates the point's side of one *boundary* between adjacent counts.
    """
    encoded_segments = []
    for shift in range(0, _BITS, segment_bits):
        segment = shiftrightunsigned("fingerprint", shift).bitwiseAND(
            2**segment_bits - 1
        )
        unary_code = (
            call_function("shiftleft", lit(1).cast("bigint"), bit_count(segment)) - 1
        )
        encoded_segments.append(shiftleft(unary_code, shift))
    return reduce(lambda left, right: left.bitwiseOR(right), encoded_segments)


def _shifted_grids(period: int, max_distance: int) -> list[int]:
    """Return grids, as signed boundary bitmasks, so that nearby points share a cell in at least one.

    Boundaries are assigned round-robin to `period` classes, and each grid omits `max_distance`
    classes. Points within `max_distance` are separated by at most that many boundaries, so some
    grid omits them all.
    """
    classes = np.arange(_BITS) % period
    return [
        np.packbits(~np.isin(classes, omitted), bitorder="little").view("<i8").item()
        for omitted in combinations(range(period), max_distance)
    ]


def _select_grids(point_count: int, max_distance: int, segment_bits: int) -> list[int]:
    """Choose grids that balance row replication against pairwise comparison cost."""

    def estimate_cost(period: int) -> float:
        return sum(
            _ROW_COST_IN_COMPARISONS
            + point_count / 2 * _collision_probability(grid_mask, segment_bits)
            for grid_mask in _shifted_grids(period, max_distance)
        )

    period = next(
        period
        for period in count(max_distance + 1)
        if estimate_cost(period) <= estimate_cost(period + 1)
    )
    return _shifted_grids(period, max_distance)


def _collision_probability(grid_mask: int, segment_bits: int) -> float:
    """Return the probability that two random fingerprints share a cell in the given grid."""

    def compute_axis_probability(shift: int) -> float:
        cell_probs = Counter()
        for popcount in range(segment_bits + 1):
            cell_probs[(2**popcount - 1) & (grid_mask >> shift)] += (
                comb(segment_bits, popcount) / 2**segment_bits
            )
        return sum(prob**2 for prob in cell_probs.values())

    return prod(map(compute_axis_probability, range(0, _BITS, segment_bits)))


def _assign_tiles(points: DataFrame, lane_size: int) -> DataFrame:
    """Assign points to bounded-size tiles: one per cell, or per salt pair in an oversized cell."""
    salt_counts = points.groupBy("cell").agg(
        ceil(F.count("*") / lane_size).alias("lanes")
    )
    points = points.join(
        materialize_lookup(salt_counts.filter(col("lanes") > 1)), "cell", "left"
    )
    num_salts = coalesce("lanes", lit(1))
    salt = pmod(xxhash64("fingerprint"), num_salts)
    other_salt = col("other")
    tile_key = xxhash64("cell", least(salt, other_salt), greatest(salt, other_salt))
    replicated = points.withColumn("other", explode(sequence(lit(0), num_salts - 1)))
    return replicated.select(tile_key.alias("tile"), "point", "fingerprint")


def _link_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each tile. Input must be sorted by tile; a tile may span batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, run_offsets(rows[0])[-2:-1])
        yield _build_spanning_forest(*complete, max_distance)
    yield _build_spanning_forest(*pending, max_distance)


def _build_spanning_forest(
    tiles: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    def filter_by_distance(
        codes: np.ndarray, indices: np.ndarray, offset: int
    ) -> np.ndarray:
        differences = (codes[indices] ^ codes[indices + offset]).view(np.uint64)
        return indices[np.bitwise_count(differences) <= max_distance]

    indices = np.arange(len(tiles))
    roots = indices.copy()
    remaining_in_tile = np.searchsorted(tiles, tiles, "right") - indices - 1
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        indices = indices[remaining_in_tile[indices] >= offset]
        verified = filter_by_distance(
            fingerprints, filter_by_distance(points, indices, offset), offset
        )
        _union_roots(roots, verified, verified + offset)
    differs_from_root = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {
            "src": fingerprints[differs_from_root],
            "dst": fingerprints[roots[differs_from_root]],
        }
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each row pair in place, with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[is_disjoint]], roots[right[is_disjoint]]
        roots[np.maximum(*root_pairs)] = np.minimum(*root_pairs)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
