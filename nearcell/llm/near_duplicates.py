"""Near-duplicate detection with MinHash LSH: banding, signature filtering, exact verification and connected components.

Documents whose signatures match on a band fall into the same bucket. Enumerating all pairs in a bucket is quadratic,
and most pairs are redundant because only connectivity matters. Instead:

1. Documents with identical shingle sets are linked by digest and deduplicated to one representative.
2. Each remaining document is compared with the best-matching pivot across its buckets. This linear pass merges most of
   each group, and repeats as long as it halves the remaining work in large buckets.
3. Buckets that still span multiple components are split into bounded tiles that compare the documents outside the
   largest component with all others. No bucket is capped and no link is lost. Each tile yields a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcell.llm.batches import map_groups
from nearcell.llm.components import find_connected_components
from nearcell.llm.scratch import ScratchStorage, broadcast_if_small, store
from nearcell.llm.shingles import (
    MinHash,
    find_verified_edges,
    signature,
    find_signature_matches,
)

# Approximate number of shingles per side of a tile. Each document adds a fixed overhead of `_DOCUMENT_WEIGHT`.
BLOCK_SHINGLES = 1_000_000
_DOCUMENT_WEIGHT = 250

# Size of a pivot tile as a fraction of a block. Pivot tiles take linear time, so a full block has no benefit.
_PIVOT_BLOCK_SHARE = 0.05

# A tile compares blocks `left` and `right` of a bucket. The low byte of the bucket key is the band index.
_TILE_KEY = ("bucket", "left", "right")
_MEMBER_COLUMNS = (*_TILE_KEY, "block", "doc_id", "component")


def find_near_duplicate_groups(
    documents: DataFrame,
    method: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in a connected component of similar texts, and only that document is kept. Every
    edge is verified against the full shingle sets of the complete texts.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null id are never linked either;
    they are kept and have a null component. Rows with the same id get the same `component_id` and `kept`. Other
    columns are ignored. Empty input produces empty output.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    with ScratchStorage(documents.sparkSession) as scratch:
        signatures = scratch.store(_compute_signatures(texts, method))
        labels = _ComponentSearch(texts, method, block_shingles, scratch).components(
            signatures
        )
        labeled_docs = _with_components(
            signatures.select("doc_id", "n_shingles"), labels
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component"))
        return store(
            labeled_docs.withColumn("kept", is_kept).withColumnRenamed(
                "component", "component_id"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups`, with all columns unchanged."""
    duplicate_ids = broadcast_if_small(
        find_near_duplicate_groups(documents, method)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(texts: DataFrame, method: MinHash) -> DataFrame:
    """Compute the size, digest and MinHash signature of each document's shingle set."""
    hash_family = method.hash_family()

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingle_sets = (method.shingles(text.as_py()) for text in batch["text"])
            rows = [
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles.tobytes()),
                    signature(shingles, hash_family),
                )
                for shingles in shingle_sets
            ]
            columns = [batch["doc_id"], *map(pa.array, zip(*rows))]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "signature"]
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _with_components(table: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `component` of each `doc_id`. An unlabeled document is its component's root and uses its own id."""
    labeled_docs = table.join(
        broadcast_if_small(labels).withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labeled_docs.withColumn("component", F.coalesce("component", "doc_id"))


def _split_tile_members(tile_key: tuple, members: pa.Table) -> list[np.ndarray]:
    """Return the row indices of the members in a tile's left and right blocks."""
    return [
        np.flatnonzero(members["block"].to_numpy() == block) for block in tile_key[1:]
    ]


def _count_matching_hashes(one: str, other: str, num_hashes: int) -> Column:
    """Count the positions at which two signature columns have the same MinHash value."""

    def count_matches(
        left_signatures: pa.Array, right_signatures: pa.Array
    ) -> pa.Array:
        left, right = (
            np.frombuffer(b"".join(side.to_pylist()), "<u2")
            for side in (left_signatures, right_signatures)
        )
        return pa.array((left == right).reshape(-1, num_hashes).sum(axis=1))

    return F.arrow_udf(count_matches, "long")(one, other)


class _ComponentSearch:
    """A multi-pass search for connected components of near-duplicate documents."""

    def __init__(
        self,
        texts: DataFrame,
        method: MinHash,
        block_shingles: int,
        scratch: ScratchStorage,
    ):
        self.texts = texts
        self.method = method
        self.block_shingles = block_shingles
        self.scratch = scratch

    def components(self, hashed_docs: DataFrame) -> DataFrame:
        """Return the `component` of each `node`, omitting the root (smallest id) of each component."""
        hashed_docs = hashed_docs.filter(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        duplicates = self._exact_copies(hashed_docs)
        labels = find_connected_components(
            duplicates.select("doc_id", "original"), self.scratch
        )
        unique_docs = hashed_docs.join(
            broadcast_if_small(duplicates.select("doc_id", "digest")),
            ["doc_id", "digest"],
            "left_anti",
        )
        memberships = self._seats(unique_docs)
        signatures = unique_docs.select("doc_id", "signature")

        previous_cost = math.inf
        while True:
            bucket_members = _with_components(memberships, labels)
            buckets = self.scratch.store(self._mixed_buckets(bucket_members))
            cost = buckets.agg(
                F.sum((F.col("outer_blocks") - 1) * F.col("blocks"))
            ).first()[0]
            if cost is None:
                return labels
            bucket_members = bucket_members.join(broadcast_if_small(buckets), "bucket")
            if previous_cost < math.inf and not 0 < cost < previous_cost / 2:
                return self._merge(
                    labels, self._tile_members(bucket_members, signatures)
                )
            labels = self._merge(
                labels, self._pivot_tiles(self._best_pivots(bucket_members, signatures))
            )
            previous_cost = cost

    def _exact_copies(self, hashed_docs: DataFrame) -> DataFrame:
        """Find documents with the same shingle set as an `original` that has a smaller id."""
        digest_groups = hashed_docs.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("documents")
        )
        duplicate_digests = broadcast_if_small(
            self.scratch.store(
                digest_groups.filter(F.col("documents") > 1).drop("documents")
            )
        )
        duplicates = hashed_docs.select("doc_id", "digest").join(
            duplicate_digests, "digest"
        )
        return self.scratch.store(
            duplicates.filter(F.col("doc_id") != F.col("original"))
        )

    def _seats(self, hashed_docs: DataFrame) -> DataFrame:
        """Return one row per document and LSH `bucket`, excluding singleton buckets."""
        band_bytes = 2 * self.method.rows
        bands = hashed_docs.select(
            "*",
            F.explode(F.sequence(F.lit(0), F.lit(self.method.bands - 1))).alias("band"),
        )
        band_hash = F.xxhash64(
            F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        )
        memberships = bands.select(
            F.shiftleft(band_hash, 8).bitwiseOR(F.col("band")).alias("bucket"),
            "doc_id",
            (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        )
        shared_buckets = self.scratch.store(
            memberships.groupBy("bucket")
            .count()
            .filter(F.col("count") > 1)
            .select("bucket")
        )
        return self.scratch.store(
            memberships.join(broadcast_if_small(shared_buckets), "bucket", "left_semi")
        )

    def _mixed_buckets(self, bucket_members: DataFrame) -> DataFrame:
        """Return each multi-component bucket with its largest component (`main`), a `pivot` from it and block counts.

        The first `outer_blocks` of the `blocks` hold the documents outside the main component.
        """
        component_stats = bucket_members.groupBy("bucket", "component").agg(
            (-F.count("*")).alias("precedence"),
            F.min("doc_id").alias("pivot"),
            F.sum("weight").alias("weight"),
        )
        buckets = component_stats.groupBy("bucket").agg(
            F.min(F.struct("precedence", "component", "pivot", "weight")).alias("main"),
            F.sum("weight").alias("weight"),
        )
        outer_blocks = F.ceil(
            (F.col("weight") - F.col("main.weight")) / self.block_shingles
        )
        return buckets.filter(outer_blocks > 0).select(
            "bucket",
            F.col("main.component").alias("main"),
            "main.pivot",
            outer_blocks.alias("outer_blocks"),
            (outer_blocks + F.ceil(F.col("main.weight") / self.block_shingles)).alias(
                "blocks"
            ),
        )

    def _best_pivots(
        self, bucket_members: DataFrame, signatures: DataFrame
    ) -> DataFrame:
        """Pair each document outside a bucket's main component with its closest `pivot`, if enough hashes match."""
        doc_columns = ("doc_id", "component", "weight")
        pairs = bucket_members.filter(F.col("component") != F.col("main")).select(
            *doc_columns, "pivot", "main"
        )
        pairs = (
            pairs.distinct()
            .join(signatures, "doc_id")
            .join(signatures.toDF("pivot", "pivot_signature"), "pivot")
        )
        match_count = _count_matching_hashes(
            "signature", "pivot_signature", self.method.bands * self.method.rows
        )
        sort_key = F.struct(
            (-F.col("agreement")).alias("precedence"), "pivot", "main", "agreement"
        )
        best_pairs = (
            pairs.withColumn("agreement", match_count)
            .groupBy(*doc_columns)
            .agg(F.min(sort_key).alias("best"))
        )
        verified_pairs = best_pairs.filter(
            F.col("best.agreement") >= self.method.least_agreement()
        )
        return self.scratch.store(
            verified_pairs.select(*doc_columns, "best.pivot", "best.main")
        )

    def _pivot_tiles(self, pivot_pairs: DataFrame) -> DataFrame:
        """Build tiles with a pivot on the left and a bounded number of its matched documents on the right.

        The task that reads a pivot's text emits every copy of it, so it is replicated per tile, not per document.
        """
        num_tiles = F.ceil(
            F.sum("weight") / (_PIVOT_BLOCK_SHARE * self.block_shingles)
        ).alias("tiles")
        skewed_pivots = self.scratch.store(
            pivot_pairs.groupBy("pivot").agg(num_tiles).filter(F.col("tiles") > 1)
        )
        right_block = 1 + F.pmod(F.xxhash64("doc_id"), F.coalesce("tiles", F.lit(1)))
        tiled_pairs = pivot_pairs.join(
            broadcast_if_small(skewed_pivots), "pivot", "left"
        ).withColumns(
            {"bucket": F.col("pivot"), "left": F.lit(0), "right": right_block}
        )
        candidates = tiled_pairs.select(
            *_TILE_KEY, F.col("right").alias("block"), "doc_id", "component"
        )
        return candidates.union(
            tiled_pairs.select(
                *_TILE_KEY, F.col("left").alias("block"), "pivot", "main"
            ).distinct()
        )

    def _tile_members(
        self, bucket_members: DataFrame, signatures: DataFrame
    ) -> DataFrame:
        """Split buckets into tiles and keep the documents whose signature matches another in the same tile."""
        outer_blocks = F.col("outer_blocks")
        total_blocks = F.col("blocks")
        doc_hash = F.xxhash64("doc_id")
        is_outside_main = F.col("component") != F.col("main")
        block = F.when(is_outside_main, F.pmod(doc_hash, outer_blocks)).otherwise(
            outer_blocks + F.pmod(doc_hash, total_blocks - outer_blocks)
        )
        paired_block = F.explode(
            F.sequence(
                F.lit(0),
                F.when(is_outside_main, total_blocks).otherwise(outer_blocks) - 1,
            )
        )
        members = bucket_members.join(signatures, "doc_id").select(
            "*", block.alias("block"), paired_block.alias("partner")
        )
        members = members.withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        rows_per_band = self.method.rows
        min_matches = self.method.least_agreement()

        def filter_by_signature(tile_key: tuple, members: pa.Table) -> Iterator[tuple]:
            blocks, doc_ids, components = (
                members[name].to_numpy() for name in ("block", "doc_id", "component")
            )
            tile_signatures = members["signature"].to_pylist()
            band = tile_key[0] & 0xFF
            for i in find_signature_matches(
                tile_signatures,
                components,
                _split_tile_members(tile_key, members),
                band,
                rows_per_band,
                min_matches,
            ):
                yield *tile_key, blocks[i], doc_ids[i], components[i]

        schema = ", ".join(f"`{name}` long" for name in _MEMBER_COLUMNS)
        return map_groups(
            members.select(*_MEMBER_COLUMNS, "signature"),
            _TILE_KEY,
            filter_by_signature,
            schema,
        )

    def _merge(self, labels: DataFrame, members: DataFrame) -> DataFrame:
        """Compare the texts within each tile and merge the components connected by a verified edge."""
        method = self.method

        def verify_edges(tile_key: tuple, members: pa.Table) -> Iterator[tuple]:
            shingle_sets = [
                method.shingles(text) for text in members["text"].to_pylist()
            ]
            sides = [
                side[[len(shingle_sets[i]) > 0 for i in side]]
                for side in _split_tile_members(tile_key, members)
            ]
            return find_verified_edges(
                shingle_sets, members["component"].to_numpy(), sides, method
            )

        members = self.scratch.store(members)
        if members.isEmpty():
            return labels
        edges = map_groups(
            self.texts.join(broadcast_if_small(members), "doc_id"),
            _TILE_KEY,
            verify_edges,
            "one long, other long",
        )
        merged_labels = find_connected_components(edges, self.scratch)
        updated_labels = _with_components(
            labels.toDF("node", "doc_id"), merged_labels
        ).select("node", "component")
        return self.scratch.store(updated_labels.union(merged_labels))
