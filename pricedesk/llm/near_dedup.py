"""Near-duplicate document clustering: SetSketch LSH banding, estimation and exact verification.

Identical shingle sets are reduced to one representative. Representatives with a matching band of
registers share a bucket. Each is first compared with the minimum id across its buckets, which
merges nearly all duplicates in linear work. A second pass compares the remaining pairs that share a
bucket but belong to different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    substring,
    when,
    xxhash64,
)

from pricedesk.llm.batches import (
    from_binary,
    rechunk_batches,
    limit_arrow_batches,
    to_binary,
)
from pricedesk.llm.graph import group_roots
from pricedesk.llm.set_sketch import (
    REGISTER_DTYPE,
    JointLikelihood,
    compute_set_sketches,
)
from pricedesk.llm.shingles import SHINGLE_WORDS, compute_shingle_sets
from pricedesk.llm.tables import (
    WORD_PATTERN,
    replicate_rows,
    broadcast_if_small,
    materialize_for_join,
    read_documents,
    row_key,
)
from pricedesk.llm.tiles import (
    BOTH,
    LEFT,
    RIGHT,
    in_tiles,
    get_partner_ranges,
    map_tiles,
    find_tile_boundaries,
    iter_tile_pairs,
)
from pricedesk.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
)

_SKETCH_SCHEMA = (
    "doc_id long, row_key struct<id: long not null, content: long not null>, "
    "n_shingles long, digest binary, registers binary"
)
_SHINGLE_OWNER_SCHEMA = "doc_id long, owner long, shingle long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 400,000 for pairs exactly at the
    threshold, and about 1 in 200 million at similarity 0.8.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = SHINGLE_WORDS
    bands: int = 48
    registers_per_band: int = 5
    # Confidence, in standard deviations, needed to reject a pair without the exact check.
    deviations: float = 5.0
    # Approximate limits on documents and shingles per block. Each task compares two blocks.
    block_documents: int = 400
    block_shingles: int = 400_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_shingles`` and ``component_id`` for each row.

    Two documents share an edge if the Jaccard similarity of their full shingle sets is at least
    the threshold. ``component_id`` is the minimum id in the connected component.

    Null or blank text has no shingles and no edges. Rows with a null id also have no edges, and get
    a null ``component_id``. Rows that share an id form one node, with the edges of all their texts.
    Other columns are ignored. Texts are never truncated, and empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    return materialize_result(
        docs.sparkSession, _SearchContext(docs, similarity).grouped_rows
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the minimum id in each component, deduplicating repeated rows."""
    copies = col("doc_id").eqNullSafe(col("component_id")).cast("long")
    copy_counts = find_near_duplicates(docs, similarity).withColumn("copies", copies)
    return replicate_rows(docs, row_key("text"), copy_counts, combine=F.max)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component and whether the document is kept."""
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    clustered = find_near_duplicates(read_documents(spark, data_dir))
    return clustered.select("doc_id", "n_shingles", "component_id", is_kept)


class _SearchContext:
    """DataFrames shared across the stages of one near-duplicate search."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._texts = docs.select(col("doc_id").cast("long"), "text")
        self._worded = self._texts.where(col("text").rlike(WORD_PATTERN))
        self._similarity = similarity

    def grouped_rows(self) -> DataFrame:
        keyed = self._texts.withColumn("row_key", row_key("text"))
        sketches = materialize(
            keyed.mapInArrow(
                partial(_compute_sketches, self._similarity), _SKETCH_SCHEMA
            )
        )
        valid_sketches = sketches.where(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        self._distinct = materialize(
            valid_sketches.groupBy("digest", "n_shingles", "registers").agg(
                F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_copy")
            )
        )
        buckets = materialize(self._shared_buckets())
        first_pass_roots = materialize_for_join(
            group_roots(self._links(materialize(_group_by_leader(buckets))))
        )
        second_pass_edges = self._links(
            self._without_loners(_group_by_min_component(buckets, first_pass_roots))
        )
        roots = materialize_for_join(
            group_roots(
                self._copies(valid_sketches)
                .union(first_pass_roots)
                .union(second_pass_edges)
            )
        )
        return _with_component_ids(
            sketches.select("doc_id", "row_key", "n_shingles"), roots
        )

    def _copies(self, sketches: DataFrame) -> DataFrame:
        """Return edges from documents with identical shingle sets to their representative."""
        duplicate_sets = self._distinct.where(col("doc_id") != col("last_copy"))
        representatives = duplicate_sets.select(
            "digest", col("doc_id").alias("original")
        )
        return sketches.join(materialize_for_join(representatives), "digest").select(
            "doc_id", "original"
        )

    def _shared_buckets(self) -> DataFrame:
        """Return the members of each multi-document ``bucket`` and its minimum id as ``leader``."""
        band_bytes = self._similarity.registers_per_band * REGISTER_DTYPE.itemsize
        bands = explode(sequence(lit(0), lit(self._similarity.bands - 1)))
        bucket = xxhash64(
            "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
        )
        members = self._distinct.withColumn("band", bands).select(
            bucket.alias("bucket"), "doc_id", "n_shingles"
        )
        candidate_buckets = (
            members.groupBy("bucket")
            .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
            .where(col("leader") != col("last"))
        )
        return members.join(
            materialize_for_join(candidate_buckets.drop("last")), "bucket"
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune oversized groups, such as documents that share only boilerplate.

        At threshold t, both documents in a matching pair share at least a fraction t of their
        shingles, and the smaller at least 2t / (1 + t). ``BOTH``-side members with too many unique
        shingles for the first bound are dropped. Those that fail the second move to ``LEFT``, so
        they are not compared with each other. No edges are lost.
        """
        members = materialize(members)
        side = col("side")
        size = col("n_shingles")
        t = self._similarity.threshold
        total_load = F.sum(self._load()).alias("crowd")
        group_loads = members.where(side == BOTH).groupBy("group").agg(total_load)
        oversized, num_oversized = materialize_and_count(
            group_loads.where(col("crowd") > 2)
        )
        if not num_oversized:
            return members
        members = members.join(
            broadcast_if_small(oversized, num_oversized), "group", "left"
        )
        in_oversized_group = col("crowd").isNotNull()

        def has_overlap_below(fraction: Fraction) -> Column:
            below_bound = (
                size - col("own")
            ) * fraction.denominator < size * fraction.numerator
            return coalesce(
                in_oversized_group & (side == BOTH) & below_bound, lit(False)
            )

        return materialize(
            members.join(
                self._own_shingles(members.where(in_oversized_group)), "doc_id", "left"
            )
            .where(~has_overlap_below(t))
            .withColumn(
                "side", when(has_overlap_below(2 * t / (1 + t)), LEFT).otherwise(side)
            )
            .drop("crowd", "own")
        )

    def _own_shingles(self, members: DataFrame) -> DataFrame:
        """Count the shingles unique to each member text and return the minimum per ``doc_id``."""
        unique_shingles = (
            self._worded.join(
                materialize_for_join(members.select("doc_id").distinct()),
                "doc_id",
                "left_semi",
            )
            .withColumn("owner", xxhash64("doc_id", "text"))
            .mapInArrow(
                partial(_explode_shingles, self._similarity), _SHINGLE_OWNER_SCHEMA
            )
            .groupBy("shingle")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.min("owner").alias("owner"),
                F.max("owner"),
            )
            .where(col("owner") == col("max(owner)"))
        )
        counts_per_text = unique_shingles.groupBy("doc_id", "owner").count()
        return materialize_for_join(
            counts_per_text.groupBy("doc_id").agg((F.min("count") - 1).alias("own"))
        )

    def _links(self, members: DataFrame) -> DataFrame:
        """Compare the members of each group and return edges between components.

        Pairs are filtered by sketch first, so text is joined only for documents likely to match.
        """
        sketches = self._distinct.select("doc_id", "n_shingles", "registers")
        candidates = map_tiles(
            in_tiles(members, "doc_id", self._load()).join(
                sketches, ["doc_id", "n_shingles"]
            ),
            partial(_filter_candidates, self._similarity),
            "group long, tile long, side int, doc_id long, component_id long",
        )
        with_texts = self._worded.join(
            materialize_for_join(candidates), "doc_id"
        ).distinct()
        return map_tiles(
            with_texts,
            partial(_verify_candidates, self._similarity),
            "node long, root long",
        )

    def _load(self) -> Column:
        shingle_load = col("n_shingles") / self._similarity.block_shingles
        return greatest(shingle_load, lit(1 / self._similarity.block_documents))


def _with_component_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def _group_by_leader(buckets: DataFrame) -> DataFrame:
    """Build groups that compare each document only with the minimum leader of its buckets."""
    doc_id, leader = col("doc_id"), col("leader")
    doc_groups = buckets.groupBy("doc_id", "n_shingles").agg(
        array(F.min(leader), F.max(when(leader == doc_id, leader))).alias("groups")
    )
    return doc_groups.select(
        "doc_id",
        "n_shingles",
        doc_id.alias("component_id"),
        explode(array_distinct(array_compact("groups"))).alias("group"),
    ).withColumn("side", when(col("group") == doc_id, RIGHT).otherwise(LEFT))


def _group_by_min_component(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Build groups that cover all cross-component pairs in each bucket.

    Buckets with the same minimum component form one group. A duplicate cluster is therefore
    compared with its unmerged candidates once instead of once per band, and members of the minimum
    component are not compared with each other.
    """
    members = _with_component_ids(buckets, roots)
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(F.min("component_id").alias("group"), F.max("component_id").alias("last"))
        .where(col("group") != col("last"))
    )
    return (
        members.join(materialize_for_join(unresolved_buckets.drop("last")), "bucket")
        .select("doc_id", "n_shingles", "component_id", "group")
        .distinct()
        .withColumn(
            "side", when(col("component_id") == col("group"), RIGHT).otherwise(BOTH)
        )
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_registers = similarity.bands * similarity.registers_per_band
    for docs in rechunk_batches(batches):
        hashes, offsets = compute_shingle_sets(docs["text"], similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        ]
        registers = compute_set_sketches(hashes, offsets, num_registers).ravel()
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "row_key": docs["row_key"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "registers": to_binary(
                    registers, np.arange(len(docs) + 1) * num_registers
                ),
            }
        )


def _explode_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each text's shingles, plus ``owner`` as a sentinel so every text has a unique one."""
    for docs in rechunk_batches(batches):
        hashes, offsets = compute_shingle_sets(docs["text"], similarity.shingle_words)
        owners = docs.select(["doc_id", "owner"])
        yield owners.append_column("shingle", docs["owner"])
        exploded = owners.take(np.repeat(np.arange(len(docs)), np.diff(offsets)))
        yield exploded.append_column("shingle", pa.array(hashes.view(np.int64)))


def _filter_candidates(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep members whose sketches do not rule out a match with another component in their tile."""
    registers = from_binary(tiles["registers"], REGISTER_DTYPE)[0].reshape(
        len(tiles), -1
    )
    sizes = tiles["n_shingles"].to_numpy()
    components = tiles["component_id"].to_numpy()
    is_candidate = np.zeros(len(tiles), bool)
    for a, b in iter_tile_pairs(tiles):
        needs_check = (components[a] != components[b]) & ~(
            is_candidate[a] & is_candidate[b]
        )
        a, b = a[needs_check], b[needs_check]
        likelihood = JointLikelihood(registers[a], registers[b], sizes[a], sizes[b])
        passed = likelihood.may_reach(
            float(similarity.threshold), similarity.deviations
        )
        is_candidate[a[passed]] = is_candidate[b[passed]] = True
    return tiles.select(["group", "tile", "side", "doc_id", "component_id"]).filter(
        is_candidate
    )


def _verify_candidates(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Check exact Jaccard similarity and map merged components to their minimum id per tile."""
    hashes, offsets = compute_shingle_sets(tiles["text"], similarity.shingle_words)
    sizes, t = np.diff(offsets), similarity.threshold
    shingles = pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.intp)
    shingle_mask = np.zeros(len(hashes), np.int32)
    components = tiles["component_id"].to_numpy()
    roots = components.copy()
    partner_starts, _ = get_partner_ranges(tiles)
    for start, end in pairwise(find_tile_boundaries(tiles)):
        tile_roots = roots[start:end]
        for row, first in enumerate(partner_starts[start:end], start):
            if (roots[first:end] == roots[row]).all():
                continue
            row_shingles = shingles[offsets[row] : offsets[row + 1]]
            shingle_mask[row_shingles] = 1
            hits = shingle_mask[shingles[offsets[first] : offsets[end]]]
            shingle_mask[row_shingles] = 0
            intersection = np.add.reduceat(
                hits, offsets[first:end] - offsets[first], dtype=np.int64
            )
            union = sizes[row] + sizes[first:end] - intersection
            matched_roots = roots[first:end][
                intersection * t.denominator >= union * t.numerator
            ]
            if len(matched_roots):
                roots_to_merge = np.append(matched_roots, roots[row])
                tile_roots[np.isin(tile_roots, roots_to_merge)] = roots_to_merge.min()
    return pa.record_batch({"node": components, "root": roots}).filter(
        components != roots
    )
