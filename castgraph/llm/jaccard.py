"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Words are split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of
shingles; a document with too few words uses its whole word sequence as its only shingle. A null,
empty or blank text has an empty set and matches nothing, not even another empty set. Rows are keyed
by ``doc_id`` and text, so rows that share an id are each joined on their own text.

:mod:`castgraph.llm.shingle_sets` deduplicates the sets and orders shingles by rarity, and
:mod:`castgraph.llm.prefix_join` finds the similar pairs. ``docs`` is read twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.llm.prefix_join import counted_links, find_similar_pairs, spanning_links
from castgraph.llm.shingle_sets import (
    Similarity,
    build_ranked_sets,
    row_key,
    summarise_sets,
)
from castgraph.llm.staging import (
    materialise_and_free_shuffles,
    materialise_and_free_stages,
)
from castgraph.operators.components import label_components
from castgraph.operators.joins import ReusableJoinTable
from castgraph.workspace import Stage


class JaccardJoin:
    """A similarity self-join over rows of ``doc_id`` and ``text``. Empty input gives empty results."""

    def __init__(self, docs: DataFrame, similarity: Similarity = Similarity()) -> None:
        self._docs, self._similarity = docs, similarity
        summaries = summarise_sets(docs, similarity.width)
        self._members = summaries.rows.select("key", "set")
        # Order rows by id, nulls last, then by text hash.
        sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
        classes = self._members.groupBy("set").agg(
            F.count("*").alias("copies"), F.min(sort_key).alias("first")
        )
        self._classes = materialise_and_free_shuffles(
            classes.withColumn("node", F.monotonically_increasing_id())
        ).rows
        ranked_sets = build_ranked_sets(docs, summaries, similarity).join(
            self._classes, "set"
        )
        self._sets = materialise_and_free_shuffles(
            ranked_sets.select("node", "set.size", "copies", "shingles")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        ``component_id`` is the smallest id in the row's connected component, including its own; it
        is null only if all those ids are. ``n_links`` counts the other rows similar to this one,
        including duplicate rows.
        """
        edges = self._edges(counted_links)
        link_counts = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        classes = self._classes.join(link_counts, "node", "left").withColumn(
            "links", F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        )
        return self._with_heads(classes, edges, "links").select(
            "key.doc_id",
            F.col("set.size").alias("n_shingles"),
            F.col("head.doc_id").alias("component_id"),
            F.when(F.col("set.size") > 0, F.col("links")).otherwise(0).alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct sets once, as ``doc_a``, ``doc_b`` and ``jaccard``.

        A set is represented by its smallest id, as in :meth:`representatives`. Near-duplicates
        produce a quadratic number of pairs, so prefer :meth:`components` for large clusters.
        """
        pairs = find_similar_pairs(self._sets, self._similarity)
        nodes = self._classes.select("node", "first.key.doc_id", "set.size")
        for side in "ab":
            pairs = pairs.join(nodes.toDF(side, f"id_{side}", f"size_{side}"), side)
        union_size = F.col("size_a") + F.col("size_b") - F.col("overlap")
        ids = F.array_sort(F.array("id_a", "id_b"))
        return pairs.select(ids[0], ids[1], F.col("overlap") / union_size).toDF(
            "doc_a", "doc_b", "jaccard"
        )

    def representatives(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id``, the smallest id with the same set."""
        empty_edges = self._classes.select("node", "node").toDF("a", "b").limit(0)
        members = self._with_heads(self._classes, empty_edges)
        return members.select(
            "key.doc_id", F.col("head.doc_id").alias("representative_id")
        )

    def deduplicated(self) -> DataFrame:
        """Return one unchanged row per component, chosen by smallest id, then smallest text hash."""
        edges = self._edges(spanning_links)
        representative_keys = (
            self._with_heads(self._classes, edges)
            .where("key = head")
            .select("key")
            .distinct()
        )
        keyed_docs = self._docs.select(
            F.struct("*").alias("row"), row_key()
        ).dropDuplicates(["key"])
        return keyed_docs.join(
            materialise_and_free_shuffles(representative_keys).rows, "key"
        ).select("row.*")

    def _edges(self, find_edges: Callable[[Stage, Similarity], DataFrame]) -> DataFrame:
        return materialise_and_free_stages(
            self._docs.sparkSession, lambda: find_edges(self._sets, self._similarity)
        )

    def _with_heads(
        self, classes: DataFrame, edges: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Add each member's component representative (``head``) and its class's ``extra_columns``."""
        labelled = materialise_and_free_shuffles(
            classes.join(
                label_components(edges.select("a", "b")), "node", "left"
            ).select(
                "set",
                "first",
                F.coalesce("label", "node").alias("label"),
                *extra_columns,
            )
        )
        heads = materialise_and_free_shuffles(
            labelled.rows.groupBy("label").agg(F.min("first")["key"].alias("head"))
        )
        classes_with_heads = ReusableJoinTable(
            labelled.rows.drop("first"), "label"
        ).join(heads.rows, heads.count)
        members = ReusableJoinTable(self._members, "set").join(
            classes_with_heads.drop("label"), labelled.count
        )
        head = F.when(F.col("set.size") > 0, F.col("head")).otherwise(F.col("key"))
        return members.withColumn("head", head)
