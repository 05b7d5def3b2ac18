"""Near-duplicate document detection by Jaccard similarity of word shingles.

1. Build a SetSketch for each text, and deduplicate identical shingle sets into one node.
2. Assign nodes that match on a band of registers to the same LSH bucket.
3. Compare each node with the most central node in its largest bucket. This connects most of a
   large duplicate group at the cost of one comparison per duplicate.
4. Within each bucket, compare nodes that are still unconnected, in tiles of bounded size.

Each comparison first estimates similarity from the two sketches. Only pairs that may reach the
threshold are verified against their full shingle sets, and only verified pairs become edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays, setsketch
from ordermill.llm.tasks import Batches, map_texts, sanitise_text
from ordermill.llm.tiles import TileBatch, assign_tiles, map_tiles
from ordermill.llm.words import hash_words, tokenize_on_whitespace
from ordermill.operators.components import connected_components
from ordermill.operators.joins import skew_join
from ordermill.operators.keys import KeySet
from ordermill.scratch import materialize_table

_SHINGLES_PER_BLOCK = 1_000_000
_PAIRS_PER_BATCH = 20_000


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-5,
    block_rows: int = 512,
) -> DataFrame:
    """Group near duplicates, returning `(doc_id, n_shingles, component_id, kept)` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words`
    consecutive words; a shorter text forms a single shingle. Two texts match if the Jaccard
    similarity of their shingle sets is at least `threshold`. `component_id` is the lowest id in the
    connected component, and that row is marked `kept`. There are no false positives. A match right
    at the threshold is missed with probability about `false_negative_rate`, and stronger matches
    are missed far less often.

    A text that is null or has no words matches nothing and is kept. Duplicate rows get identical
    results, and a row with a null id only matches rows with an identical shingle set.
    Columns other than `doc_id` and `text` are ignored.
    """
    matcher = _Matcher(shingle_words, threshold, false_negative_rate)
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    summary = map_texts("text", matcher.summarise, _Matcher.SUMMARY)
    summaries = texts.withColumn("summary", summary).select(
        "doc_id", "row_key", "summary.*"
    )
    summaries = materialize_table(summaries)
    nodes = _deduplicate_shingle_sets(summaries)
    shingle_sets = _attach_shingle_sets(texts, nodes, matcher)
    assignments = _assign_provisional_components(shingle_sets, matcher)
    edges = _find_cross_component_edges(
        assignments, shingle_sets, matcher, block_rows
    ).union(assignments["first_id", "component"])
    components = connected_components(edges).toDF("first_id", "component")
    node_components = skew_join(
        nodes.select("digest", "check", "first_id"), components, "first_id"
    )
    component = F.coalesce("component", "first_id", "doc_id")
    return skew_join(summaries, node_components, ["digest", "check"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate `docs` to one representative row per group in `groups`, keeping all columns.

    An id is retained if any of its rows is marked `kept`. Only one row is returned per id.
    """
    key = F.xxhash64("doc_id").alias("key")
    id_stats = groups.groupBy(key).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize_table(
        id_stats.where("NOT kept OR rows > 1").drop("rows")
    )
    rows = docs.select(key, F.struct("*").alias("row"))
    deduplicated = KeySet(duplicate_keys.select("key")).reject(rows)
    retained_keys = KeySet(duplicate_keys.where("kept").select("key"))
    if retained_keys.size:
        duplicates = retained_keys.select(rows).groupBy("key")
        deduplicated = deduplicated.union(
            duplicates.agg(F.min_by("row", F.xxhash64("row.text")))
        )
    return deduplicated.select("row.*")


def _deduplicate_shingle_sets(summaries: DataFrame) -> DataFrame:
    sets = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = sets.groupBy("digest", "check", "n_shingles", "registers")
    nodes = sets.agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key")
    )
    return materialize_table(nodes.withColumn("node", F.monotonically_increasing_id()))


def _find_shared_buckets(nodes: DataFrame, band_size: int) -> DataFrame:
    """Return each node's shared LSH `buckets`, the largest one (`fullest`) and its `centrality`."""
    width = band_size * setsketch.REGISTER_TYPE.itemsize
    band = F.explode(F.lit(list(range(setsketch.NUM_REGISTERS // band_size))))
    banded = nodes.withColumn("band", band).selectExpr(
        "node",
        "band",
        f"xxhash64(band, substring(registers, band * {width} + 1, {width})) bucket",
    )
    bucket_sizes = (
        banded.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    return (
        skew_join(banded, bucket_sizes, "bucket", "inner")
        .groupBy("node")
        .agg(
            F.collect_list(F.struct("band", "bucket")).alias("buckets"),
            F.max_by("bucket", F.struct("crowd", "bucket")).alias("fullest"),
            F.sum("crowd").alias("centrality"),
        )
    )


def _attach_shingle_sets(
    texts: DataFrame, nodes: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Return the nodes that share a bucket, each with its `leader` and full set of `shingles`."""
    candidates = nodes.drop("digest", "check").join(
        _find_shared_buckets(nodes, matcher.band_size), "node"
    )
    candidates = materialize_table(candidates)
    leaders = (
        candidates.select(
            "node", "centrality", F.explode("buckets.bucket").alias("fullest")
        )
        .groupBy("fullest")
        .agg(F.max_by("node", F.struct("centrality", "node")).alias("leader"))
    )
    candidate_texts = KeySet(candidates.select("row_key")).select(texts.drop("doc_id"))
    node_texts = candidate_texts.dropDuplicates(["row_key"])
    node_texts = node_texts.join(skew_join(candidates, leaders, "fullest"), "row_key")
    shingles = map_texts("text", matcher.full_sets, "binary")
    return materialize_table(
        node_texts.withColumn("shingles", shingles).drop("text", "row_key")
    )


def _assign_provisional_components(
    shingle_sets: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Assign each node a provisional `component`: its leader's id if they match, else its own."""
    node_struct = F.struct("first_id", "n_shingles", "registers", "shingles")
    leaders = shingle_sets.select("node", node_struct).toDF("leader", "other")
    followers = skew_join(shingle_sets.where("node != leader"), leaders, "leader")
    is_match = F.arrow_udf(matcher.are_linked, "boolean")(node_struct, "other")
    component = F.when(is_match, F.col("other.first_id")).otherwise(F.col("first_id"))
    columns = "node", "buckets", "first_id", "n_shingles"
    leader_rows = shingle_sets.where("node = leader").select(*columns, "first_id")
    return materialize_table(
        followers.select(*columns, component.alias("component")).union(leader_rows)
    )


def _find_cross_component_edges(
    assignments: DataFrame, shingle_sets: DataFrame, matcher: _Matcher, block_rows: int
) -> DataFrame:
    """Find edges between components in each bucket, using all but the largest as the probe side."""
    members = assignments.select("node", "n_shingles", "component", F.inline("buckets"))
    members = members.withColumnRenamed("bucket", "group")
    row_weight = F.greatest("n_shingles", F.lit(_SHINGLES_PER_BLOCK // block_rows))
    weights = (
        members.groupBy("group", "component")
        .agg(F.sum(row_weight).alias("weight"))
        .groupBy("group")
    )
    bucket_stats = weights.agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / _SHINGLES_PER_BLOCK).alias(
            "probing"
        ),
        F.ceil(F.max("weight") / _SHINGLES_PER_BLOCK).alias("resting"),
    )
    to_compare = skew_join(members, bucket_stats.where("probing > 0"), "group", "inner")
    tiled = assign_tiles(
        to_compare.withColumn("probes", F.expr("component != largest"))
    )
    with_sketches = skew_join(
        tiled.drop("largest"), shingle_sets.select("node", "registers"), "node", "inner"
    )
    candidates = map_tiles(with_sketches, matcher.screen, with_sketches.schema.toDDL())
    with_shingles = skew_join(
        candidates, shingle_sets.select("node", "shingles"), "node", "inner"
    )
    return map_tiles(with_shingles, matcher.verify, "component long, other long")


@dataclass(frozen=True)
class _Matcher:
    """Executor-side shingling, sketching and similarity checks."""

    SUMMARY = "n_shingles long, digest long, check long, registers binary"

    shingle_words: int
    threshold: float
    miss: float

    @property
    def band_size(self) -> int:
        return setsketch.band_size(self.threshold, self.miss)

    def summarise(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit fingerprint and sketch of each text's shingle set."""
        shingles, offsets = self._shingles(texts)
        registers = setsketch.build_sketches(shingles, offsets)
        columns = {
            "n_shingles": np.diff(offsets),
            "digest": arrays.row_sums(shingles, offsets).view(np.int64),
            "check": arrays.row_sums(arrays.mix64(shingles), offsets).view(np.int64),
            "registers": arrays.to_binary(
                registers, np.arange(len(offsets)) * setsketch.NUM_REGISTERS
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def full_sets(self, texts: pa.Array) -> pa.Array:
        return arrays.to_binary(*self._shingles(texts))

    def are_linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of (size, sketch, shingle set) structs meets the threshold."""
        sizes = [side.field("n_shingles").to_numpy() for side in (left, right)]
        sketches = (
            _decode_registers(side.field("registers")) for side in (left, right)
        )
        is_candidate = setsketch.SketchComparison(*sketches, *sizes).may_reach(
            self.threshold, self.miss
        )
        sets = (left.field("shingles"), right.field("shingles"))
        overlap = np.zeros_like(sizes[0])
        for row in np.flatnonzero(is_candidate):
            set_pair = (
                np.frombuffer(side[row].as_buffer(), np.uint64) for side in sets
            )
            overlap[row] = np.count_nonzero(_isin_sorted(*set_pair))
        return pa.array(self._reaches(overlap, sum(sizes)))

    def screen(self, tiles: TileBatch) -> Batches:
        """Yield the rows that belong to at least one candidate pair in their tile."""
        is_candidate = np.zeros(len(tiles.rows), bool)
        for left, right in self._plausible_pairs(tiles):
            is_candidate[left] = is_candidate[right] = True
        yield tiles.rows.filter(is_candidate)

    def verify(self, tiles: TileBatch) -> Batches:
        """Yield verified edges that form a spanning forest of the components in each tile."""
        shingles, offsets = arrays.from_binary(tiles.rows["shingles"], np.uint64)
        component = tiles.rows["component"].to_numpy().copy()
        tile = arrays.offsets_to_row_indices(tiles.offsets)
        edges = []
        for left, right in self._plausible_pairs(tiles):
            rows, starts = np.unique(left, return_index=True)
            for row, candidates in zip(rows, np.split(right, starts[1:])):
                candidates = candidates[component[candidates] != component[row]]
                candidates = candidates[
                    self._are_similar(shingles, offsets, row, candidates)
                ]
                matched_components = np.unique(component[candidates])
                edges += [(component[row], other) for other in matched_components]
                tile_components = component[
                    tiles.offsets[tile[row]] : tiles.offsets[tile[row] + 1]
                ]
                tile_components[np.isin(tile_components, matched_components)] = (
                    component[row]
                )
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"component": endpoints[:, 0], "other": endpoints[:, 1]})

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with row offsets."""
        words = tokenize_on_whitespace(texts)
        size = self.shingle_words
        counts = np.diff(words.offsets)
        # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
        starts = words.offsets[:-1] + size * np.arange(len(counts))
        padded = np.zeros(len(words.codes) + size * len(counts), np.uint64)
        padded[arrays.concatenate_ranges(starts, counts)] = hash_words(
            words.vocabulary
        )[words.codes]
        hashes = np.zeros(len(padded) - size + 1, np.uint64)
        for position in range(size):
            hashes = (
                hashes * arrays.GOLDEN_GAMMA + padded[position : position + len(hashes)]
            )
        counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
        shingles = arrays.mix64(hashes[arrays.concatenate_ranges(starts, counts)])
        return arrays.sort_and_deduplicate_rows(
            shingles, arrays.sizes_to_offsets(counts)
        )

    def _plausible_pairs(
        self, tiles: TileBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield cross-component pairs that share no earlier band and pass the sketch filter."""
        registers = _decode_registers(tiles.rows["registers"])
        sizes, band, component = (
            tiles.rows[name].to_numpy() for name in ("n_shingles", "band", "component")
        )
        keys = self._band_keys(registers)
        for rows in arrays.iter_bounded_slices(tiles.partners, _PAIRS_PER_BATCH):
            left = np.repeat(np.arange(rows.start, rows.stop), tiles.partners[rows])
            right = arrays.concatenate_ranges(
                tiles.first_partner[rows], tiles.partners[rows]
            )
            is_earlier_band = np.arange(keys.shape[1]) < band[left, None]
            shares_earlier_band = ((keys[left] == keys[right]) & is_earlier_band).any(
                axis=1
            )
            needs_comparison = ~shares_earlier_band & (
                component[left] != component[right]
            )
            left = left[needs_comparison]
            right = right[needs_comparison]
            comparison = setsketch.SketchComparison(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            is_candidate = comparison.may_reach(self.threshold, self.miss)
            yield left[is_candidate], right[is_candidate]

    def _band_keys(self, registers: np.ndarray) -> np.ndarray:
        size = self.band_size
        keys = np.zeros((len(registers), setsketch.NUM_REGISTERS // size), np.uint64)
        for position in range(size):
            keys = (
                keys * arrays.GOLDEN_GAMMA
                + registers[:, position::size][:, : keys.shape[1]]
            )
        return keys

    def _are_similar(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        row: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        probe_set = shingles[offsets[row] : offsets[row + 1]]
        candidate_sets, set_offsets = arrays.take_rows(shingles, offsets, candidates)
        overlap = arrays.row_sums(
            _isin_sorted(probe_set, candidate_sets).astype(np.int64), set_offsets
        )
        return self._reaches(overlap, len(probe_set) + np.diff(set_offsets))

    def _reaches(self, overlap: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap * threshold.denominator
            >= (total_sizes - overlap) * threshold.numerator
        )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return arrays.from_binary(column, setsketch.REGISTER_TYPE)[0].reshape(
        -1, setsketch.NUM_REGISTERS
    )


def _isin_sorted(sorted_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    return sorted_set.take(np.searchsorted(sorted_set, values), mode="clip") == values
