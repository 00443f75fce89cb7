"""Multi-pattern text matching using only equi-joins.

Texts and terms are split into segments (see `earshot.functions.boundaries`), so an occurrence is
an n-gram of consecutive segments that equals a term. Two joins find these n-grams:

1. Each text segment is joined to *signatures*: "a term of `width` segments has this anchor segment
   at `offset`". Terms with the same anchor, offset and width share a signature, so the work per
   text does not grow with the number of terms.
2. The candidate n-gram (column `run`) selected by each signature is joined to the terms.

If the terms are small enough to broadcast, the texts are never shuffled. Otherwise a Bloom filter
of the terms is broadcast instead. It drops non-matching candidates map-side, so only about one row
per match is shuffled for the term join. If the signatures are also too large to broadcast, they
are merged into hash buckets by anchor, and the Bloom filter drops the extra candidates this
produces. Only when the filter is saturated as well are the texts shuffled once to join their
signatures. In every case, the work per term is linear in the text length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    get,
    inline,
    length,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from earshot.functions.boundaries import (
    BOUNDARY_MARKER,
    BoundaryMode,
    mark_term,
    mark_text,
)
from earshot.operators.joins import (
    KeyBloomFilter,
    materialize_lookup,
    fits_broadcast,
    join_summary,
    is_estimated_small,
)
from earshot.workspace import eager_checkpoint

_OFFSET_INDEX_STRIDE = 256
_WIDTH_BITS = 32
_POOLING_STEP = 4

# Look-ahead sizes, in segments, tried in turn when searching for a term's next occurrence.
_LOOK_AHEADS = (2**7, 2**11, 2**15, 2**19)


class TermIndex:
    """An index of terms, built once and matched against any number of DataFrames.

    `terms` must have distinct rows and a `term` column without ASCII punctuation. Its other
    columns are passed through to the matches.
    """

    def __init__(
        self, terms: DataFrame, boundary_mode: BoundaryMode = BoundaryMode.BOUNDARY
    ):
        self._edges = boundary_mode
        self._term_columns = terms.columns
        entries = eager_checkpoint(_build_index_entries(terms, boundary_mode)).filter(
            col("run").isNotNull()
        )
        self._is_small = fits_broadcast(entries)
        signatures = _signatures_by_anchor(entries)
        self._outlines = signatures if self._is_small else eager_checkpoint(signatures)
        self._has_few_outlines = self._is_small or fits_broadcast(self._outlines)
        self._terms = entries.drop("anchor", "width")
        if not self._is_small:
            self._term_filter = KeyBloomFilter(entries.select("run", "offset"))
        if not self._has_few_outlines:
            self._anchor_filter = KeyBloomFilter(self._outlines.select("anchor"))
            self._pools = (
                None
                if self._term_filter.is_crowded
                else _pool_signatures(self._outlines)
            )

    def matches(self, df: DataFrame, text: Column) -> DataFrame:
        """Return one row per input row and term found in its `text`, ignoring repeat occurrences.

        The result has the input and term columns, plus `marked_text` for downstream checks.
        """
        candidates = self._runs(self._cut(df, text))
        if self._is_small:
            matched = self._join_terms(candidates).filter(_is_last_occurrence())
        else:
            filtered = _deduplicate_per_text(self._term_filter.sift(candidates))
            matched = (
                self._fetch_terms(filtered)
                if is_estimated_small(df)
                else self._join_terms(filtered)
            )
        return matched.select(*df.columns, *self._term_columns, "marked_text")

    def occurrences(self, df: DataFrame, text: Column) -> DataFrame:
        """Return each occurrence of a non-empty term, with its 1-based character `position`."""
        candidates = self._runs(_with_offset_index(self._cut(df, text)))
        candidates = (
            candidates if self._is_small else self._term_filter.sift(candidates)
        )
        matched = self._join_terms(
            candidates.withColumn("position", _segment_position())
        ).filter("term <> ''")
        return matched.select(*df.columns, *self._term_columns, "position")

    def _cut(self, df: DataFrame, text: Column) -> DataFrame:
        return _with_segments(
            df.withColumn("marked_text", mark_text(text, self._edges))
        )

    def _runs(self, segmented_texts: DataFrame) -> DataFrame:
        """Return every candidate n-gram that matches a term signature."""
        start = col("first_piece")
        width = col("width")
        has_both_boundaries = (start > 0) & (start + width < size("pieces"))
        return (
            self._join_outlines(segmented_texts)
            .withColumn("first_piece", col("piece_no") - col("offset"))
            .filter(has_both_boundaries)
            .withColumn(
                "run", concat_ws(BOUNDARY_MARKER, F.slice("pieces", start + 1, width))
            )
        )

    def _join_outlines(self, segmented_texts: DataFrame) -> DataFrame:
        """Join segments to the signatures they anchor, adding `piece_no`, `offset` and `width`."""
        if self._has_few_outlines:
            return _explode_signatures(
                _explode_segments(segmented_texts).join(
                    broadcast(self._outlines), "anchor"
                )
            )

        if self._pools is not None:
            hash_bucket, signatures = self._pools
            segments = self._anchor_filter.sift(
                _explode_segments(segmented_texts)
            ).withColumn("pool", hash_bucket)
            return _explode_signatures(segments.join(broadcast(signatures), "pool"))

        keyed_texts = segmented_texts.withColumn("text_key", _digest("marked_text"))
        segments = self._anchor_filter.sift(_explode_segments(keyed_texts))
        positions = (
            _explode_signatures(
                segments.join(self._outlines.hint("rebalance"), "anchor")
            )
            .groupBy("text_key")
            .agg(collect_set(struct("piece_no", "offset", "width")).alias("places"))
        )
        # Segment arrays are several times larger than their text, so re-split after the shuffle.
        joined = _with_segments(
            join_summary(keyed_texts.drop("pieces"), positions, "text_key")
        )
        return joined.select(*segmented_texts.columns, inline("places"))

    def _join_terms(self, candidates: DataFrame) -> DataFrame:
        """Join to terms. The key includes `offset`, as several signatures can yield one n-gram."""
        terms = broadcast(self._terms) if self._is_small else self._terms
        return candidates.join(terms, ["run", "offset"])

    def _fetch_terms(self, candidates: DataFrame) -> DataFrame:
        """Join a micro-batch's few candidates, using a semi-join to avoid shuffling the terms."""
        matched_terms = self._terms.join(
            materialize_lookup(candidates.select("run")), "run", "left_semi"
        )
        return candidates.join(materialize_lookup(matched_terms), ["run", "offset"])


def _build_index_entries(terms: DataFrame, boundary_mode: BoundaryMode) -> DataFrame:
    """Anchor each term at its longest segment, which is the least likely to be a common word."""
    ranked_segments = transform(
        "pieces",
        lambda segment, i: struct(
            length(segment), segment.alias("piece"), i.alias("at")
        ),
    )
    return (
        terms.withColumn("marked_term", mark_term("term", boundary_mode))
        .withColumn("run", substring("marked_term", 2, length("marked_term") - 2))
        .withColumn("pieces", split("run", BOUNDARY_MARKER))
        .withColumn("longest", array_max(ranked_segments))
        .select(
            *terms.columns,
            "marked_term",
            "run",
            xxhash64("longest.piece").alias("anchor"),
            col("longest.at").alias("offset"),
            size("pieces").alias("width"),
        )
    )


def _signatures_by_anchor(entries: DataFrame) -> DataFrame:
    """Group signatures by anchor, packing each into a bigint to keep the broadcast small."""
    signature = shiftleft(col("offset").cast("bigint"), _WIDTH_BITS) + col("width")
    return entries.groupBy("anchor").agg(collect_set(signature).alias("outlines"))


def _pool_signatures(signatures: DataFrame) -> tuple[Column, DataFrame] | None:
    """Hash anchors into progressively fewer buckets until the merged signatures can be broadcast.

    Returns the bucket expression and the signatures per bucket, or None if even a single bucket
    is too large.
    """
    exploded = signatures.select("anchor", explode("outlines").alias("outline"))
    num_buckets = signatures.count()
    while num_buckets > 1:
        num_buckets = max(1, num_buckets // _POOLING_STEP)
        hash_bucket = pmod("anchor", lit(num_buckets))
        signatures_by_bucket = eager_checkpoint(
            exploded.groupBy(hash_bucket.alias("pool")).agg(
                collect_set("outline").alias("outlines")
            )
        )
        if fits_broadcast(signatures_by_bucket):
            return hash_bucket, signatures_by_bucket
    return None


def _explode_signatures(anchors: DataFrame) -> DataFrame:
    signature_columns = {
        "offset": shiftright("outline", _WIDTH_BITS).cast("int"),
        "width": col("outline").bitwiseAND(2**_WIDTH_BITS - 1).cast("int"),
    }
    unpacked = anchors.withColumn("outline", explode_outer("outlines")).withColumns(
        signature_columns
    )
    return unpacked.drop("outlines", "outline")


def _with_segments(marked_texts: DataFrame) -> DataFrame:
    return marked_texts.withColumn("pieces", split("marked_text", BOUNDARY_MARKER))


def _explode_segments(segmented_texts: DataFrame) -> DataFrame:
    segments = segmented_texts.select(
        "*", posexplode_outer("pieces").alias("piece_no", "piece")
    )
    return segments.withColumn("anchor", xxhash64("piece")).drop("piece")


def _digest(text_column: str) -> Column:
    return unhex(sha2(text_column, 256))


def _with_offset_index(segmented_texts: DataFrame) -> DataFrame:
    """Add a sparse index of character offsets, so position lookups need not scan from the start."""
    starts = sequence(lit(0), size("pieces"), lit(_OFFSET_INDEX_STRIDE))
    chunk_lengths = transform(
        starts, lambda start: _segments_length(start, _OFFSET_INDEX_STRIDE)
    )
    chunk_offsets = transform(
        "stretches",
        lambda _, i: aggregate(
            F.slice("stretches", 1, i), lit(0), lambda acc, x: acc + x
        ),
    )
    return segmented_texts.withColumn("stretches", chunk_lengths).withColumn(
        "milestones", chunk_offsets
    )


def _segment_position() -> Column:
    start = col("first_piece")
    chunk_offset = get("milestones", (start / _OFFSET_INDEX_STRIDE).cast("int"))
    index_in_chunk = start % _OFFSET_INDEX_STRIDE
    return chunk_offset + _segments_length(start - index_in_chunk, index_in_chunk) + 1


def _segments_length(start: Column, num_segments: Column | int) -> Column:
    return length(concat_ws("", F.slice("pieces", start + 1, num_segments)))


def _deduplicate_per_text(candidates: DataFrame) -> DataFrame:
    marked = candidates.withColumn(
        "marked_term", concat(lit(BOUNDARY_MARKER), "run", lit(BOUNDARY_MARKER))
    )
    # The explode blocks predicate pushdown. A plain filter would be pushed below the joins and
    # scan the text for candidates that the joins drop anyway.
    flagged = marked.withColumn("is_last", explode(array(_is_last_occurrence())))
    return flagged.filter("is_last").select(*candidates.columns)


def _is_last_occurrence() -> Column:
    """Check that the term does not occur later in the text, to deduplicate without a shuffle.

    The look-ahead grows exponentially, so the cost is roughly the distance to the next occurrence.
    Segments are concatenated only in the rare case that the term's anchor appears again.
    """
    start = col("first_piece")
    num_remaining = size("pieces") - start
    anchor = get("pieces", col("piece_no"))

    def recurs_within(num_segments: Column) -> Column:
        after_anchor = F.slice("pieces", col("piece_no") + 2, num_segments)
        look_ahead_text = concat_ws(
            BOUNDARY_MARKER, F.slice("pieces", start + 1, num_segments)
        )
        return array_contains(after_anchor, anchor) & look_ahead_text.contains(
            col("marked_term")
        )

    recurs = recurs_within(num_remaining)
    for look_ahead in reversed(_LOOK_AHEADS):
        recurs = (
            (num_remaining > look_ahead) & recurs_within(lit(look_ahead))
        ) | recurs
    return ~recurs
