"""An exact self-join of documents on the Jaccard similarity of their word shingles, using count-vector R-trees.

1. Reduce each text to a count vector and routing keys in one pass. Identical sets form one equivalence *class*.
2. Assign classes that share a routing key to the *neighbourhood* of the one with the smallest node id. Similar
   sets always share a key, so every similar pair (*link*) lies within a neighbourhood.
3. Split neighbourhoods into bounded tiles. An R-tree over a tile's count vectors gives upper bounds on overlaps.
4. Fetch the texts of the remaining candidate pairs only, and verify them by intersecting their sets.

A neighbourhood too large for one tile is first covered by a ring of overlapping tiles, which connects a
large cluster of near-duplicates in linear work. Then all pairs of its parts are searched, except where both
parts are already in the same connected component or their set sizes differ too much.

Words are runs of characters other than ASCII whitespace, with A-Z lower-cased. Shingles are compared by
64-bit hashes. A text with fewer words than a shingle is one shingle, and a null or blank text has none
and matches nothing. Texts are never truncated. The threshold is inclusive. Every row is a document, even
if its id is duplicated or null; a component's id is null only if all its document ids are null. Empty
input returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id

from skerry.llm import jaccard_tiles
from skerry.llm.columns import add_arrow_columns, pack_columns, row_key, unpack_columns
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import join_node_attributes
from skerry.plans.blocks import map_blocks
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.skew import join_skewed, split_hot_keys

# Approximate maximum number of documents per part, however short they are. This bounds the pairs in a tile.
_DOCUMENTS_PER_PART = 1024


@dataclass(frozen=True)
class Similarity:
    """Settings for the Jaccard similarity join.

    Attributes:
        shingle_words: The number of words in a shingle.
        threshold: The minimum Jaccard similarity for two documents to be linked.
        part_shingles: The approximate number of shingles per part (half a tile). Affects memory use, not results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    part_shingles: int = 1 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


class SimilarPairs(NamedTuple):
    """``links`` has ``(left_id, right_id, similarity)`` between classes; ``members`` has ``(doc_id, class_id)``."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets in ``(doc_id, text)``.

    Documents with identical sets form one class, identified by its smallest ``doc_id``.
    """
    with Scratch(documents.sparkSession) as scratch:
        join = _SimilarityJoin(documents, similarity, spanning=False)
        classes = scratch.store(join.classes.frame.select("node", "class_id"))
        pairs_df = join_node_attributes(join.links(), classes, "class_id").selectExpr(
            "least(src_class_id, dst_class_id) AS left_id",
            "greatest(src_class_id, dst_class_id) AS right_id",
            "similarity",
        )
        result_dfs = pairs_df.distinct(), join.members.select("doc_id", "class_id")
        return SimilarPairs(
            *(scratch.keep(scratch.store(df)).frame for df in result_dfs)
        )


def label_similarity_components(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for each row of ``(doc_id, text)``.

    ``component_id`` is the smallest id in the document's connected component. Other columns are ignored.
    """
    return _compute_components(documents, similarity).drop("key", "kept_key")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per connected component, the one with the smallest ``doc_id``, with all columns unchanged."""
    with Scratch(documents.sparkSession) as scratch:
        grouped = (
            _compute_components(documents, similarity)
            .where("component_size > 1")
            .groupBy("key")
        )
        key_stats_df = grouped.agg(
            expr("bool_or(key = kept_key) AS stays"), expr("count(1) AS copies")
        )
        duplicate_keys = scratch.keep(
            scratch.store(
                key_stats_df.where("NOT stays OR copies > 1"),
                repeated="count_if(stays)",
            )
        )
    keyed_df = pack_columns(documents, key=_key())
    deduplicated_df = join_skewed(
        keyed_df, duplicate_keys.select("key"), "key", "left_anti"
    )
    if duplicate_keys.metrics["repeated"]:
        retained_keys = duplicate_keys.where(
            "stays", duplicate_keys.metrics["repeated"]
        ).select("key")
        deduplicated_df = deduplicated_df.unionByName(
            join_skewed(keyed_df, retained_keys, "key", "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return unpack_columns(deduplicated_df)


def _key() -> Column:
    return row_key("doc_id", "text")


def _compute_components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    with Scratch(documents.sparkSession) as scratch:
        join = _SimilarityJoin(documents, similarity, spanning=True)
        labels = label_nodes(join.links(), like=join.classes)
        labelled_df = join_skewed(
            join.members.select("doc_id", "key", "n_shingles", "node"),
            labels,
            "node",
            "left",
        )
        members = scratch.store(
            labelled_df.selectExpr(
                "doc_id", "key", "n_shingles", "coalesce(component, node) AS label"
            )
        )
        components_df = members.frame.groupBy("label").agg(
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key)) AS first"),
            expr("count(1) AS size"),
        )
        representatives = scratch.store(components_df.where("size > 1"), members)
        joined_df = join_skewed(
            scratch.keep(members).frame, scratch.keep(representatives), "label", "left"
        )
    return joined_df.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
        "key",
        "coalesce(first.key, key) AS kept_key",
    )


class _SimilarityJoin:
    """A single run of the similarity join. Its intermediate tables are owned by the enclosing ``Scratch``.

    Attributes:
        members: The sketch of every row, with the ``node`` and ``class_id`` of its class.
        classes: One representative row of ``members`` for each class of non-empty sets.
    """

    def __init__(self, documents: DataFrame, similarity: Similarity, spanning: bool):
        self._similarity = similarity
        self._spanning = spanning
        self._texts = documents.select(
            col("text").cast("string"), "doc_id", _key().alias("key")
        )
        compute_sketch = partial(
            jaccard_tiles.sketch,
            width=similarity.shingle_words,
            threshold=similarity.fraction,
        )
        sketched_df = add_arrow_columns(
            self._texts, compute_sketch, ["text"], jaccard_tiles.SKETCH_SCHEMA, ["text"]
        )
        sketches = store(
            sketched_df.withColumn("serial", monotonically_increasing_id())
        )
        duplicates = (
            sketches.frame.where("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                expr("min(serial) AS node"),
                expr("min(doc_id) AS class_id"),
                expr("count(1) AS copies"),
            )
        )
        duplicates = store(duplicates.where("copies > 1").drop("copies"), sketches)
        self.members = join_skewed(
            sketches.frame, duplicates, "fingerprint", "left"
        ).withColumns(
            {
                "node": coalesce("node", "serial"),
                "class_id": coalesce("class_id", "doc_id"),
            }
        )
        self.classes = sketches.view(
            self.members.where("node = serial AND n_shingles > 0")
        )
        self._nodes = sketches.frame.selectExpr(
            "serial AS node", "key", "n_shingles", "point"
        )

    def links(self) -> DataFrame:
        """Return all ``(src, dst, similarity)`` links, or if ``spanning`` a subset with the same components."""
        assignments = store(
            self._neighbourhoods().join(self._nodes.drop("key"), "node")
        )
        oversized = store(
            self._parts(assignments.frame, "leader").where("parts > 2"), assignments
        )
        ring_tiles_df = (
            join_skewed(assignments.frame, oversized, "leader", "left")
            .selectExpr(
                "*", "explode(IF(parts IS NULL, array(0L), array(0L, 1L))) AS step"
            )
            .selectExpr(
                "xxhash64(leader, pmod(hash(node) + step, parts)) AS tile",
                "node",
                "point",
            )
        )
        ring_links = self._search(
            ring_tiles_df.selectExpr(
                "*", "node AS label", "true AS indexed", "true AS probing"
            )
        )
        if not oversized.rows:
            return ring_links.frame
        oversized_nodes_df = join_skewed(
            assignments.frame, oversized.select("leader"), "leader", "left_semi"
        )
        oversized_nodes_df = oversized_nodes_df.selectExpr("*", "node AS label")
        if self._spanning:
            labelled_df = join_skewed(
                oversized_nodes_df,
                label_nodes(ring_links.frame, like=ring_links),
                "node",
                "left",
            )
            oversized_nodes_df = labelled_df.withColumn(
                "label", coalesce("component", "node")
            )
        return ring_links.frame.unionByName(
            self._search(self._remaining_tiles(store(oversized_nodes_df))).frame
        )

    def _neighbourhoods(self) -> DataFrame:
        """Return ``(leader, node)``, assigning each node to the smallest node of every routing key it shares."""
        regular_df, hot_df = split_hot_keys(
            self.classes.frame.selectExpr("node", "explode(routes) AS route"), "route"
        )
        assignments_df = regular_df.selectExpr(
            "min(node) OVER (PARTITION BY route) AS leader", "node"
        )
        if hot_df is not None:
            leaders = store(hot_df.groupBy("route").agg(expr("min(node) AS leader")))
            assignments_df = assignments_df.unionByName(
                join_skewed(hot_df, leaders, "route").drop("route")
            )
        return (
            assignments_df.where("node <> leader")
            .selectExpr("leader", "explode(array(leader, node)) AS node")
            .distinct()
        )

    def _parts(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Return the number of size-bounded parts that each group must be split into."""
        capacity = self._similarity.part_shingles
        load_expr = f"sum(least(greatest(n_shingles, {capacity // _DOCUMENTS_PER_PART}), {capacity}))"
        return df.groupBy(*group_cols).agg(
            expr(f"ceil({load_expr} / {capacity}) AS parts")
        )

    def _remaining_tiles(self, nodes: StoredFrame) -> DataFrame:
        """Build a tile for each pair of parts in a neighbourhood that may still contain a missing link.

        Parts are bucketed by set size. A large component gets dedicated parts, with its label in ``whole``.
        """
        component_keys = ["leader", "label"]
        large_components = store(
            self._parts(nodes.frame, *component_keys).where("parts > 1"), nodes
        ).select(*component_keys, "label AS whole")
        bucket_id = expr(
            "xxhash64(leader, coalesce(whole, -1), ceil(4 * log2(n_shingles)))"
        )
        bucketed_df = join_skewed(
            nodes.frame, large_components, component_keys, "left"
        ).withColumn("kind", bucket_id)
        part_counts = store(self._parts(bucketed_df, "kind"), nodes)
        part_id = expr("xxhash64(kind, pmod(hash(node), parts))")
        partitioned = store(
            join_skewed(bucketed_df, part_counts, "kind").withColumn("part", part_id)
        )
        size_ranges_df = partitioned.frame.groupBy("leader", "whole", "part").agg(
            expr("min(n_shingles) AS smallest"), expr("max(n_shingles) AS largest")
        )
        threshold = self._similarity.fraction
        tile_assignments_df = (
            size_ranges_df.alias("a")
            .join(size_ranges_df.alias("b"), "leader")
            .where("a.part <= b.part AND NOT coalesce(a.whole = b.whole, false)")
            .where(
                f"least(a.largest, b.largest) * {threshold.denominator}"
                f" >= greatest(a.smallest, b.smallest) * {threshold.numerator}"
            )
            .selectExpr(
                "a.part AS low",
                "b.part AS high",
                "explode(array_distinct(array(a.part, b.part))) AS part",
            )
            .selectExpr(
                "part",
                "xxhash64(low, high) AS tile",
                "part = low AS indexed",
                "part = high AS probing",
            )
        )
        tiled_df = partitioned.frame.join(
            store(tile_assignments_df, nodes).lookup(), "part"
        )
        return tiled_df.select("tile", "node", "label", "point", "indexed", "probing")

    def _search(self, tiled_df: DataFrame) -> StoredFrame:
        """Find the links within each tile by generating candidates and verifying them against their texts."""
        width = self._similarity.shingle_words
        threshold = self._similarity.fraction
        find_candidates = partial(jaccard_tiles.surviving_groups, threshold=threshold)
        verify = partial(
            jaccard_tiles.verified_links,
            width=width,
            threshold=threshold,
            spanning=self._spanning,
        )
        with Scratch(tiled_df.sparkSession) as scratch:
            candidates = scratch.store(
                _map_tiles(
                    tiled_df, find_candidates, jaccard_tiles.SURVIVOR_SCHEMA
                ).distinct()
            )
            candidate_keys_df = self._nodes.select("node", "key").join(
                candidates.lookup("node"), "node", "left_semi"
            )
            texts_df = join_skewed(
                self._texts.drop("doc_id"),
                scratch.store(candidate_keys_df, candidates),
                "key",
            )
            candidate_texts_df = (
                texts_df.select("node", "text")
                .dropDuplicates(["node"])
                .join(candidates.lookup(), "node")
            )
            return scratch.keep(
                scratch.store(
                    _map_tiles(candidate_texts_df, verify, jaccard_tiles.LINK_SCHEMA)
                )
            )


def _map_tiles(df: DataFrame, function: partial, schema: str) -> DataFrame:
    return map_blocks(
        df.repartition("tile"), function, schema, ["tile"], _DOCUMENTS_PER_PART
    )
