"""Cluster near-duplicate documents: DartMinHash LSH generates candidates, and exact similarity verifies them.

A single bucket may hold a third of the corpus, so its candidate pairs are never enumerated:

1. Exact duplicates are reduced to one representative.
2. Each bucket member is compared with one pivot, the most central member. This clusters a typical group of
   near duplicates in linear time.
3. If a bucket's other members still span several clusters, those clusters are compared exactly, in tiles of
   bounded size. Pairs within a cluster are skipped, as they cannot change the result.

Similar documents that share a bucket always end up in the same cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.llm.arrays import matrix_to_list_array, mix
from rentledger.llm.components import connected_components
from rentledger.llm.darts import WeightedJaccard, WeightedSets, compute_signatures
from rentledger.llm.texts import clean_text, estimate_row_bytes, text_udf
from rentledger.operators.joins import salted_join
from rentledger.sources.workspace import materialize

_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Finds documents whose weighted word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives. With the default bands, the false negative rate is 6 in 100,000 at similarity 0.8
    and under one in a million at 0.85. ``tile_bytes`` is the text size on each side of one exact comparison.

    Case and whitespace type are ignored. Null, empty and blank texts are treated as equal. Rows with a null
    ``doc_id`` are never matched. Rows that share a ``doc_id`` are one document, which can match on any of its texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    tile_bytes: int = 1 << 20

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate connected component."""
        return (
            docs.select("doc_id")
            .join(self._later_members(docs), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping all rows and columns of the document with the smallest id in each cluster."""
        return docs.join(
            self._later_members(docs).select("doc_id"), "doc_id", "left_anti"
        ).select(docs["*"])

    def _later_members(self, docs: DataFrame) -> DataFrame:
        texts = docs.where(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long"), clean_text().alias("text")
        )
        texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        signatures = materialize(
            texts.select(
                "doc_id",
                "digest",
                estimate_row_bytes().alias("bytes"),
                self._buckets("text").alias("buckets"),
            )
        )
        digest_stats = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
        exact_duplicates = materialize(
            salted_join(
                signatures, digest_stats.where("copies > 1"), ["digest"], ["doc_id"]
            )
            .where("doc_id != first")
            .select("doc_id", "digest", "first")
        )
        members = materialize(
            _with_pivots(
                signatures.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
            )
        )
        candidates = materialize(
            texts.select("doc_id", "text").join(members, "doc_id", "left_semi")
        )

        pivot_clusters = connected_components(
            self._links(self._pivot_tiles(members), candidates)
        )
        remaining_edges = self._links(
            self._remaining_tiles(members, pivot_clusters), candidates
        )
        edges = pivot_clusters.union(remaining_edges).union(
            exact_duplicates.select("doc_id", "first")
        )
        return connected_components(edges).toDF("doc_id", "class_id")

    def _buckets(self, text_col: str) -> Column:
        def hash_bands(texts: pa.Array) -> pa.Array:
            signature = compute_signatures(
                WeightedSets.of_shingles(texts, self.shingle_words),
                self.bands * self.band_size,
            )
            return matrix_to_list_array(
                mix(signature.reshape(len(texts), self.bands, -1).sum(axis=2)).view(
                    np.int64
                )
            )

        return text_udf(hash_bands, "array<bigint>", slice_bytes=1 << 18)(text_col)

    def _chunks(self, total_bytes: Column, other_side_bytes: Column) -> Column:
        """Return one side's chunk count. The other side is replicated per chunk, so chunks shrink when it is small."""
        chunk_bytes = F.least(
            F.greatest(other_side_bytes, F.lit(self.tile_bytes / 16)),
            F.lit(self.tile_bytes),
        )
        return F.ceil(total_bytes / chunk_bytes)

    def _pivot_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each pivot with a bounded chunk of its candidates."""
        candidates = (
            members.where("doc_id != pivot")
            .select("pivot", "doc_id", "bytes")
            .distinct()
        )
        pivots = candidates.groupBy("pivot").agg(
            self._chunks(F.sum("bytes"), F.max("bytes")).alias("chunks")
        )
        chunked = salted_join(candidates, pivots, ["pivot"], ["doc_id"]).select(
            "pivot",
            "doc_id",
            F.pmod(F.xxhash64("doc_id"), F.col("chunks")).alias("chunk"),
        )
        replicas = pivots.select(
            "pivot",
            F.col("pivot").alias("doc_id"),
            F.explode(_index_range("chunks")).alias("chunk"),
        )
        return chunked.union(replicas).select(
            F.xxhash64("pivot", "chunk").alias("tile"),
            "doc_id",
            F.col("doc_id").alias("class_id"),
            (F.col("doc_id") == F.col("pivot")).alias("asks"),
            (F.col("doc_id") != F.col("pivot")).alias("answers"),
        )

    def _remaining_tiles(self, members: DataFrame, clusters: DataFrame) -> DataFrame:
        """Build tiles covering every remaining pair in a bucket, unless both members are in the pivot's cluster.

        Members outside that cluster are compared with each other per bucket. They are compared with members inside
        it once across all of the pivot's buckets, so a large cluster is not shuffled once per band.

        In both groupings, outside members go to chunks 0, 1, ... and inside members to chunks -1, -2, ...
        A tile pairs an outside query chunk (``asks``) with a candidate chunk (``answers``) of equal or lower index.
        """
        candidates = members.where("doc_id != pivot").join(
            clusters.toDF("doc_id", "own_class"), "doc_id", "left"
        )
        candidates = materialize(
            salted_join(
                candidates,
                clusters.toDF("pivot", "pivot_class"),
                ["pivot"],
                ["doc_id"],
                "left",
            )
            .withColumn("class_id", F.coalesce("own_class", "doc_id"))
            .withColumn(
                "outside", F.col("class_id") != F.coalesce("pivot_class", "pivot")
            )
        )
        outside = F.col("outside")
        keys = ["by_pivot", "group"]
        columns = ["doc_id", "bytes", "class_id", "outside"]
        by_bucket = candidates.where(outside).select(F.lit(False), "bucket", *columns)
        grouped = by_bucket.union(
            candidates.select(F.lit(True), "pivot", *columns).distinct()
        ).toDF(*keys, *columns)

        outer_bytes, inner_bytes = (
            F.sum(F.when(side, F.col("bytes")).otherwise(0))
            for side in (outside, ~outside)
        )
        unresolved_groups = (
            grouped.groupBy(keys)
            .agg(
                (F.min("class_id") < F.max("class_id")).alias("mixed"),
                self._chunks(outer_bytes, F.sum("bytes")).alias("outer"),
                self._chunks(inner_bytes, outer_bytes).alias("inner"),
            )
            .where(F.col("mixed") & (~F.col("by_pivot") | (F.col("inner") > 0)))
        )
        doc_hash = F.xxhash64("doc_id")
        chunk = F.when(outside, F.pmod(doc_hash, F.col("outer"))).otherwise(
            -1 - F.pmod(doc_hash, F.col("inner"))
        )
        inside_chunks = F.sequence(-F.col("inner"), F.lit(-1))
        paired_chunks = F.when(outside & F.col("by_pivot"), inside_chunks).otherwise(
            _index_range("outer")
        )
        chunked = salted_join(grouped, unresolved_groups, keys, ["doc_id"]).withColumn(
            "chunk", chunk
        )
        return chunked.withColumn("partner", F.explode(paired_chunks)).select(
            F.xxhash64(
                *keys, F.greatest("chunk", "partner"), F.least("chunk", "partner")
            ).alias("tile"),
            "doc_id",
            "class_id",
            (F.col("chunk") >= F.col("partner")).alias("asks"),
            (F.col("chunk") <= F.col("partner")).alias("answers"),
        )

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return enough edges to merge all clusters that have a similar query-candidate pair within a tile."""

        def compare_tile(tile: pa.Table) -> pa.Table:
            jaccard = WeightedJaccard(
                WeightedSets.of_shingles(
                    tile["text"].combine_chunks(), self.shingle_words
                )
            )
            initial_ids = tile["class_id"].to_numpy()
            cluster_ids = initial_ids.copy()
            is_candidate = tile["answers"].to_numpy().copy()
            for query in np.flatnonzero(tile["asks"].to_numpy()):
                is_candidate[query] = False
                candidates = np.flatnonzero(
                    is_candidate & (cluster_ids != cluster_ids[query])
                )
                matches = candidates[
                    jaccard.between(query, candidates)
                    >= self.threshold - _FLOAT_TOLERANCE
                ]
                ids_to_merge = cluster_ids[np.append(matches, query)]
                cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
            edges = np.unique(
                np.stack([initial_ids, cluster_ids])[:, initial_ids != cluster_ids],
                axis=1,
            )
            return pa.table({"node": edges[0], "root": edges[1]})

        return (
            tiles.join(texts, "doc_id")
            .groupBy("tile")
            .applyInArrow(compare_tile, "node bigint, root bigint")
        )


def _with_pivots(signatures: DataFrame) -> DataFrame:
    """Return the members of all buckets with at least two entries, each with its bucket's ``pivot``.

    The pivot is the member with the most bucket collisions. It tends to be the original that the others were
    copied from, and to be the same document across all buckets of a cluster.
    """
    entries = signatures.select("doc_id", "bytes", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg((F.count("*") - 1).alias("company"))
        .where("company > 0")
    )
    members = materialize(salted_join(entries, shared_buckets, ["bucket"], ["doc_id"]))
    centrality = members.groupBy("doc_id").agg(F.sum("company").alias("centrality"))
    pivots = (
        members.join(centrality, "doc_id")
        .groupBy("bucket")
        .agg(
            F.min_by("doc_id", F.struct(-F.col("centrality"), "doc_id")).alias("pivot")
        )
    )
    return salted_join(members.drop("company"), pivots, ["bucket"], ["doc_id"])


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)
