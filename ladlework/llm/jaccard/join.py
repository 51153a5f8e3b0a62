"""Jaccard self-join in Spark: connected components, similar pairs and deduplicated documents."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladlework.llm.columns import pack_columns, unpack_columns, with_struct_fields
from ladlework.llm.jaccard.crowds import find_hub_pairs, with_cluster_labels
from ladlework.llm.jaccard.families import (
    FAMILY_SCHEMA,
    form_families,
    list_links,
    sum_up_links,
)
from ladlework.llm.jaccard.index import (
    candidate_pairs,
    count_exclusive_shingles,
    family_id,
    split_families,
)
from ladlework.llm.jaccard.shingles import JaccardSimilarity
from ladlework.llm.jaccard.twins import find_equivalent_sets, collapse_equivalent_sets
from ladlework.llm.workers import make_text_udf, sanitize_utf8
from ladlework.operators.graph import with_component_labels
from ladlework.operators.joins import skew_safe_join, expanding_join, lookup_join
from ladlework.session import get_shuffle_partition_count
from ladlework.sources.scratch import materialize

_NUM_MIN_HASHES = 8
_FAMILY_PAIRS_PER_TASK = 2000
_SUMMARY_SCHEMA = "set_id bigint, links bigint, root bigint"


class JaccardJoin:
    """A similarity self-join of documents (`doc_id`, `text`), preprocessed eagerly on construction.

    Every row is a document, so rows with duplicate ids or texts are linked like any others. Null
    and blank texts have no shingles and no links. Long texts are not truncated, other columns are
    ignored, and empty input gives empty results. Each step is materialized to shared storage, and
    duplicate groups are distributed across tasks and never expanded into row pairs.
    """

    def __init__(
        self, documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
    ):
        self._documents = documents
        self._similarity = similarity
        texts = documents.select(_row_key().alias("origin"), "text")
        signature_udf = make_text_udf(
            documents.sparkSession,
            similarity.outlines,
            "n_shingles bigint, digest binary, prefix array<bigint>",
        )
        signatures = with_struct_fields(texts, signature_udf("text")).drop("text")
        self._rows = materialize(
            signatures.withColumn("set_id", F.monotonically_increasing_id())
        )
        self._sets = materialize(_distinct_sets(self._rows))
        candidates = _with_locality_key(
            materialize(_find_candidate_sets(self._rows, self._sets, similarity))
        )
        families = materialize(
            _build_families(texts, materialize(candidates), similarity)
        )
        self._outgoing, self._closed = split_families(families, similarity)

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

        `component_id` is the smallest id in the row's connected component, including its own; it is
        null only if all those ids are null. `n_links` is the number of other rows directly linked
        to the row.
        """
        rows = lookup_join(
            self._rows.drop("prefix"), self._linked_sets, ["digest"], "left"
        )
        return rows.select(
            "origin.doc_id",
            "n_shingles",
            F.coalesce("keeper.doc_id", "origin.doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def links(self) -> DataFrame:
        """Return each link between distinct sets once: `doc_id`, `other_id`, `overlap` and `union`.

        A shingle set is identified by the smallest id among its documents.
        """
        links = materialize(
            self._comparisons(_with_null_cluster(self._outgoing)).mapInArrow(
                functools.partial(list_links, self._similarity),
                "a bigint, b bigint, overlap bigint, union bigint",
            )
        )
        for side in ("a", "b"):
            doc_ids = self._sets.select("set_id", "origin.doc_id").toDF(
                side, f"{side}_id"
            )
            links = skew_safe_join(links, doc_ids, [side])
        sorted_ids = F.array_sort(F.array("a_id", "b_id"))
        return links.select(
            sorted_ids[0].alias("doc_id"),
            sorted_ids[1].alias("other_id"),
            "overlap",
            "union",
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the documents to one row per component, preserving all columns.

        The row with the smallest id is kept, with ties broken by text hash. Links are not counted,
        so near-duplicates that are already connected are not compared further.
        """
        duplicate_keys = materialize(
            lookup_join(
                self._rows.select("origin", "digest"), self._grouped_sets, ["digest"]
            )
            .groupBy("origin", (F.col("origin") == F.col("keeper")).alias("stays"))
            .count()
            .filter(~F.col("stays") | (F.col("count") > 1))
        )
        rows = pack_columns(self._documents, origin=_row_key())
        deduplicated = skew_safe_join(
            rows, duplicate_keys.select("origin"), ["origin"], "left_anti"
        )
        repeated_canonical_keys = duplicate_keys.filter("stays").select("origin")
        if not repeated_canonical_keys.isEmpty():
            exact_duplicates = skew_safe_join(
                rows, repeated_canonical_keys, ["origin"], "left_semi"
            )
            deduplicated = deduplicated.unionByName(
                exact_duplicates.dropDuplicates(["origin"])
            )
        return unpack_columns(deduplicated)

    @functools.cached_property
    def _twins(self) -> DataFrame:
        return find_equivalent_sets(self._outgoing, self._similarity)

    @functools.cached_property
    def _searched(self) -> DataFrame:
        """The families that may link to others, with one representative per equivalence class."""
        if self._twins.isEmpty():
            return self._outgoing
        return collapse_equivalent_sets(self._outgoing, self._twins)

    @functools.cached_property
    def _linked_sets(self) -> DataFrame:
        """Each linked `digest`, with `n_links` and its component's smallest row key (`keeper`)."""
        return self._connect(
            self._sum_up(self._comparisons(_with_null_cluster(self._searched)))
        )

    @functools.cached_property
    def _grouped_sets(self) -> DataFrame:
        """Like `_linked_sets` without `n_links`, so comparisons within clusters can be skipped."""
        hub_pairs = find_hub_pairs(self._searched)
        if hub_pairs.isEmpty():
            return self._linked_sets.drop("n_links")
        hub_summaries = self._sum_up(_join_family_pairs(self._searched, hub_pairs))
        other_summaries = self._sum_up(
            self._comparisons(
                with_cluster_labels(self._searched, _edges(hub_summaries))
            )
        )
        return self._connect(hub_summaries.union(other_summaries)).drop("n_links")

    def _comparisons(self, families: DataFrame) -> DataFrame:
        """Return `left` and `right` families to compare; `right` is null for intra-family links."""
        pairs = materialize(candidate_pairs(families, self._similarity))
        families = families.drop("crowd")
        multi_member = families.union(self._closed).filter(F.size("set_ids") > 1)
        intra_family = multi_member.select(F.struct("*").alias("left"))
        return _join_family_pairs(families, pairs).unionByName(
            intra_family, allowMissingColumns=True
        )

    def _sum_up(self, comparisons: DataFrame) -> DataFrame:
        summarize = functools.partial(sum_up_links, self._similarity)
        return materialize(comparisons.mapInArrow(summarize, _SUMMARY_SCHEMA))

    def _connect(self, summaries: DataFrame) -> DataFrame:
        link_counts = summaries.groupBy(F.col("set_id").alias("node")).agg(
            F.sum("links").alias("links")
        )
        nodes = (
            skew_safe_join(self._sets, self._twins, ["set_id"], "left")
            .withColumn("node", F.coalesce("stand_in", "set_id"))
            .transform(lookup_join, link_counts, ["node"], "left")
            .withColumn(
                "n_links",
                F.zeroifnull("links") + F.coalesce("twin_copies", "copies") - 1,
            )
            .filter(F.col("n_links") > 0)
            .select("node", "digest", "origin", "n_links")
        )
        labelled = with_component_labels(nodes, _edges(summaries))
        canonical_keys = materialize(
            labelled.groupBy("label").agg(_min_row_key().alias("keeper"))
        )
        return materialize(
            skew_safe_join(labelled, canonical_keys, ["label"]).select(
                "digest", "n_links", "keeper"
            )
        )


def _row_key() -> Column:
    """Build a join key that identifies a row even if its id is null or duplicated."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def _min_row_key() -> Column:
    return F.min(F.struct(F.col("origin.doc_id").isNull(), "origin"))["origin"]


def _distinct_sets(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("set_id").alias("set_id"),
            _min_row_key().alias("origin"),
            F.count("*").alias("copies"),
        )
    )


def _find_candidate_sets(
    rows: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the sets that pass the prefix filter, each with its lowest hashes as `marks`.

    The prefixes of linked sets overlap by at least the margin. Most sets share less than that with
    all other prefixes combined and can be pruned.
    """
    distinct_rows = skew_safe_join(rows, sets.select("set_id"), ["set_id"], "left_semi")
    prefixes = distinct_rows.select("set_id", F.explode("prefix").alias("shingle"))
    signatures = rows.select(
        "set_id",
        "n_shingles",
        F.size("prefix").alias("prefix_length"),
        F.slice("prefix", 1, _NUM_MIN_HASHES).alias("marks"),
    )
    shared_count = F.col("prefix_length") - F.zeroifnull("unshared")
    return (
        sets.join(signatures, "set_id")
        .join(count_exclusive_shingles(prefixes, "set_id"), "set_id", "left")
        .filter(shared_count * 100 >= F.col("n_shingles") * similarity.margin)
        .select("set_id", "origin", "copies", "marks")
    )


def _with_locality_key(candidates: DataFrame) -> DataFrame:
    """Replace `marks` with a key that co-locates similar sets: shared hashes, most common first."""
    min_hashes = candidates.select("set_id", F.explode("marks").alias("mark"))
    shared_hashes = materialize(
        min_hashes.groupBy("mark").count().filter(F.col("count") > 1)
    )
    locality_key = F.sort_array(F.collect_list(F.struct("count", "mark")), asc=False)[
        "mark"
    ]
    keys = (
        skew_safe_join(min_hashes, shared_hashes, ["mark"])
        .groupBy("set_id")
        .agg(locality_key.alias("kinship"))
    )
    return candidates.drop("marks").join(keys, "set_id", "left")


def _build_families(
    texts: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    return (
        skew_safe_join(texts, candidates, ["origin"])
        .dropDuplicates(["set_id"])
        .repartitionByRange(
            get_shuffle_partition_count(texts.sparkSession), "kinship", "set_id"
        )
        .sortWithinPartitions("kinship", "set_id")
        .select("set_id", "copies", sanitize_utf8("text").alias("text"))
        .mapInArrow(functools.partial(form_families, similarity), FAMILY_SCHEMA)
    )


def _with_null_cluster(families: DataFrame) -> DataFrame:
    return families.withColumn("crowd", F.lit(None).cast("bigint"))


def _join_family_pairs(families: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each pair of ids (`a`, `b`) to its `left` and `right` family."""

    def build_join_side(join_key: str, alias: str) -> DataFrame:
        return families.select(family_id().alias(join_key), F.struct("*").alias(alias))

    with_left = expanding_join(
        pairs, build_join_side("a", "left"), ["a"], _FAMILY_PAIRS_PER_TASK
    )
    return skew_safe_join(with_left, build_join_side("b", "right"), ["b"]).select(
        "left", "right"
    )


def _edges(summaries: DataFrame) -> DataFrame:
    return summaries.select("set_id", "root").toDF("a", "b")
