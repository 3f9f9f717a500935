"""Detect near-duplicate documents with SetSketch and verify them on their full shingle sets.

1. Sketch each text in a single pass, and deduplicate texts with identical shingle sets.
2. Hash similar sets into shared buckets by LSH banding of the registers.
3. In each bucket, link the sets that may meet the threshold, using a likelihood test on their
   sketches. The connected components are the candidate *clusters*; every true link lies within one.
4. Reread only the clustered texts, and link each cluster by exact Jaccard similarity.

Steps 3 and 4 use ``linking``, so no bucket or cluster is capped or expanded into all its pairs.
With the default 32 bands of 5, a pair at exactly 0.8 is missed about 4 times in a million.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import (
    to_binary,
    run_offsets,
    from_binary,
    run_ids,
    hash_uint64,
    text_slices,
)
from ledgerlens.llm.frames import broadcast_if_small
from ledgerlens.llm.linking import (
    BLOCK_BYTES,
    MEMBER_BYTES,
    merge_similar_rows,
    build_similarity_edges,
    estimate_member_bytes,
)
from ledgerlens.llm.set_sketch import joint_estimate, sketch_sets
from ledgerlens.llm.words import Runs, shingle_sets
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.skew import lookup
from ledgerlens.storage import checkpoint

# A pair is pruned without exact verification only if the log odds against a match exceed this.
MAX_LOG_ODDS = 12


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and search parameters for near-duplicate detection.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to be linked.
        bands, band_registers: A pair with similarity s shares no bucket with probability
            ``(1 - s ** band_registers) ** bands``; use shorter bands for a lower threshold.
        block_bytes: Target block size for splitting the work. Does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_registers: int = 5
    block_bytes: int = BLOCK_BYTES

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def sketch_type(self) -> np.dtype:
        return np.dtype([("registers", "<u2", (self.registers,)), ("size", "<i8")])

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size, 128-bit fingerprint and sketch of each text's shingle set."""
        for batch in batches:
            for row_slice in text_slices(batch["text"], 1 << 19):
                shingles = shingle_sets(batch["text"][row_slice], self.width)
                sketches = np.empty(len(shingles.counts), self.sketch_type)
                sketches["registers"] = sketch_sets(shingles, self.registers)
                sketches["size"] = shingles.counts
                low, high = (
                    Runs(hashes.view(np.int64), shingles.counts).sums()
                    for hashes in (shingles.values, hash_uint64(shingles.values))
                )
                payloads = to_binary(sketches, np.ones(len(sketches), int))
                columns = [
                    batch["node"][row_slice],
                    shingles.counts,
                    low,
                    high,
                    payloads,
                ]
                yield pa.record_batch(
                    columns, ["node", "size", "low", "high", "payload"]
                )

    def join_sketches(
        self, payloads: pa.Array, block_sizes: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        sketches = from_binary(payloads, self.sketch_type)
        registers = sketches["registers"]
        set_sizes = sketches["size"]

        def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_size = set_sizes[left]
            right_size = set_sizes[right]
            mask = self._reaches(
                np.minimum(left_size, right_size), np.maximum(left_size, right_size)
            )
            register_pair = registers[left[mask]], registers[right[mask]]
            _, log_odds = joint_estimate(
                *register_pair,
                (left_size / (left_size + right_size))[mask],
                self.threshold,
            )
            mask[mask] = log_odds <= MAX_LOG_ODDS
            return mask

        return merge_similar_rows(block_sizes, roots, is_candidate_pair)

    def join_texts(
        self, payloads: pa.Array, block_sizes: np.ndarray, roots: np.ndarray
    ) -> np.ndarray:
        block_bounds = pairwise(run_offsets(block_sizes).tolist())
        return np.concatenate(
            [
                self._join_block(payloads[start:end], roots[start:end] - start) + start
                for start, end in block_bounds
            ]
        )

    def _join_block(self, texts: pa.Array, roots: np.ndarray) -> np.ndarray:
        """Merge texts by exact Jaccard similarity, using bitsets of the shingles they share."""
        shingles = shingle_sets(texts, self.width)
        _, shingle_ids, doc_freq = np.unique(
            shingles.values, return_inverse=True, return_counts=True
        )
        is_shared = (doc_freq > 1)[shingle_ids]
        bit_idx = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
        bitsets = np.zeros((len(texts), bit_idx.max(initial=0) // 64 + 1), np.uint64)
        flat_idx = (
            run_ids(shingles.counts)[is_shared] * bitsets.shape[1] + bit_idx // 64
        )
        np.add.at(bitsets.ravel(), flat_idx, 1 << (bit_idx % 64).view(np.uint64))

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
                axis=1, dtype=np.int64
            )
            return self._reaches(
                overlap, shingles.counts[left] + shingles.counts[right] - overlap
            )

        return merge_similar_rows(np.array([len(texts)]), roots, is_similar)

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        threshold = Fraction(f"{self.threshold:.6f}")
        return numerator * threshold.denominator >= denominator * threshold.numerator


def _bucket_members(sketches: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return the sketches in each LSH bucket of two or more, deduplicating identical buckets."""
    band_bytes = 2 * config.band_registers
    band_value = F.substring("payload", F.col("band") * band_bytes + 1, band_bytes)
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    ).select(F.xxhash64("band", band_value).alias("group"), "node", "high")
    bucket_bytes = F.col("members") * (config.sketch_type.itemsize + MEMBER_BYTES)
    buckets = checkpoint(
        banded.groupBy("group")
        .agg(F.count("*").alias("members"), F.bit_xor("high").alias("signature"))
        .where("members > 1")
        .groupBy("members", "signature")
        .agg(F.min("group").alias("group"))
        .select("group", F.ceil(bucket_bytes / config.block_bytes).alias("blocks"))
    )
    members = lookup(banded, buckets, ["group"], spread=["node"])
    return members.join(sketches.select("node", "payload"), "node")


def _cluster_members(
    texts: DataFrame, clusters: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    node_clusters = broadcast_if_small(clusters.toDF("node", "group"))
    members = checkpoint(
        texts.join(node_clusters, "node")
        .select("group", "node", F.col("text").cast("binary").alias("payload"))
        .distinct()
    )
    num_blocks = F.ceil(
        F.sum(estimate_member_bytes("payload")) / config.block_bytes
    ).alias("blocks")
    large_clusters = broadcast_if_small(
        members.groupBy("group").agg(num_blocks).where("blocks > 1")
    )
    return lookup(members, large_clusters, ["group"], "left", ["node"]).fillna(
        {"blocks": 1}
    )


def near_duplicate_groups(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) into connected components of near duplicates.

    Each text is represented by the 64-bit hashes of its distinct word shingles, with A to Z
    lowercased. A text shorter than the shingle width yields one shingle of all its words.

    Returns:
        For each row, ``doc_id``, the set size ``n_shingles``, the lowest ID in its group as
        ``component_id``, and ``kept``, which is true if that is the row's own ID. Null texts, texts
        without words and null IDs are never linked; rows with a null ID are kept. Rows with the
        same ID are one document, linked through any of their texts. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    schema = "node long, size long, low long, high long, payload binary"
    sketches = checkpoint(
        texts.mapInArrow(lambda batches: config.sketch(batches), schema)
    )
    valid_sketches = sketches.where("size > 0 AND node IS NOT NULL")
    distinct_sketches = checkpoint(
        valid_sketches.groupBy("low", "high", "payload").agg(
            F.min("node").alias("node"), F.count("*").alias("copies")
        )
    )

    candidate_edges = build_similarity_edges(
        _bucket_members(distinct_sketches, config),
        config.join_sketches,
        config.block_bytes,
    )
    members = _cluster_members(
        texts, connected_components(candidate_edges.distinct()), config
    )
    verified_edges = build_similarity_edges(
        members, config.join_texts, config.block_bytes
    )

    representatives = distinct_sketches.where("copies > 1").select(
        "low", "high", F.col("node").alias("first")
    )
    duplicates = lookup(
        valid_sketches.drop("payload"),
        representatives,
        ["low", "high"],
        spread=["node"],
    )
    components = connected_components(
        verified_edges.union(duplicates.select("first", "node"))
    )
    component_id = F.coalesce("component", "node")
    return sketches.join(components, "node", "left").select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` marks as kept, unchanged."""
    duplicate_ids = (
        near_duplicate_groups(docs, config).where("NOT kept").select("doc_id")
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(duplicate_ids), "doc_id", "anti").select(
        "row.*"
    )
