"""An exact Jaccard self-join on word shingles, using prefix filtering in rarest-first order.

Two sets that meet the threshold share one of their rarest few shingles, their *prefix*. Documents
are joined on prefix shingles, and must pass the length, positional and suffix filters of PPJoin+
(Xiao, Wang, Lin and Yu, 2008) before their overlap is counted. No pair is verified twice.

Only the connected components (*classes*) are needed, so pairs that are already connected are
skipped. This keeps the cost of a large group of near-duplicates linear: documents that share a
frequent prefix shingle are first compared with just two anchors, and then only the pairs that are
still in different classes are checked.
"""

from fractions import Fraction
from itertools import count, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientloom.graph.components import connected_components
from clientloom.llm.shingles import DIGEST_COLUMNS, PARITY_COLUMNS, ShingledCorpus
from clientloom.operators.sizes import ensure_parallelism
from clientloom.operators.skew import HotKeys, bucket_join, salted_join
from clientloom.settings import changed_settings
from clientloom.sources.collections import empty_dataframe
from clientloom.sources.schemas import LONG, schema
from clientloom.sources.scratch import stage, stage_with_metrics, stage_result

_SUFFIX_PARTS = 16
_ANCHORS = 2
# Up to this many candidate pairs, broadcast their ids so that only their sets are shuffled.
_MAX_BROADCAST_IDS = 1_000_000
# Repeat the anchor pass while it eliminates at least this fraction of the remaining pairs.
_MIN_GAIN = 0.1
# Every step is materialized to a table, after which its shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _ceil_product(factor: Fraction, value: Column) -> Column:
    """Compute ceil(factor * value) in integer arithmetic, so no pair at the threshold is lost."""
    numerator = value * factor.numerator + (factor.denominator - 1)
    return F.call_function("div", numerator, F.lit(factor.denominator))


def _join_group_aggregates(
    df: DataFrame, keys: list[str], how: str, **aggregates: Column
) -> DataFrame:
    """Join rows to the aggregates of multi-row groups, without sending a whole group to one task."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("members"), *agg_exprs)
        .filter("members > 1")
    )
    return salted_join(df, groups.drop("members"), keys, "doc_id", how)


def _suffix_bound(one: np.ndarray, other: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted sets, from segment sizes between pivots."""
    pivots = one[:: len(one) // _SUFFIX_PARTS + 1]
    sizes = [
        np.diff(np.searchsorted(side, pivots), append=len(side))
        for side in (one, other)
    ]
    return np.minimum(*sizes).sum()


def _intersection_size(one: np.ndarray, other: np.ndarray) -> int:
    return len(np.intersect1d(one, other, assume_unique=True))


def overlap_reaches(one: np.ndarray, other: np.ndarray, needed: int) -> bool:
    """Return whether two sorted sets share at least ``needed`` elements.

    The suffixes are only intersected if their upper bound is high enough.
    """
    if min(len(one), len(other)) < needed:
        return False
    prefix_end = min(one[-needed], other[-needed])
    split, other_split = (
        np.searchsorted(side, prefix_end, "right") for side in (one, other)
    )
    missing = needed - _intersection_size(one[:split], other[:other_split])
    suffixes = one[split:], other[other_split:]
    return bool(
        _suffix_bound(*suffixes) >= missing and _intersection_size(*suffixes) >= missing
    )


def _with_tiebreaker(value: Column, tiebreaker: Column) -> Column:
    """Pack a 31-bit value and a tiebreaker into a long, which unlike a struct aggregates without a sort."""
    return F.shiftleft(value.cast("long"), 32) + F.shiftrightunsigned(tiebreaker, 32)


def _init_singleton_classes(postings: DataFrame, seed: int) -> DataFrame:
    """Make each posting a singleton class, with its document as the candidate for both anchors."""
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    remaining_fraction = F.col("facts.remaining") / F.col("facts.size")
    return postings.withColumns(
        {
            "members": F.lit(1),
            "centrality": _with_tiebreaker(remaining_fraction * 2**30, doc_hash),
            "central": F.col("doc_id"),
            "draw": doc_hash,
            "drawn": F.col("doc_id"),
        }
    )


def _merge_classes(classes: DataFrame) -> DataFrame:
    """Aggregate to one class per shingle and component, with the best candidate for each anchor."""
    return classes.groupBy("shingle", "component").agg(
        F.sum("members").alias("members"),
        F.max("centrality").alias("centrality"),
        F.max_by("central", "centrality").alias("central"),
        F.max("draw").alias("draw"),
        F.max_by("drawn", "draw").alias("drawn"),
    )


def _find_multi_class_shingles(classes: DataFrame) -> DataFrame:
    """Find shingles with multiple classes. Ties break deterministically, so task retries agree."""
    members = F.col("members").cast("double")
    shingles = classes.groupBy("shingle").agg(
        F.count("*").alias("classes"),
        ((F.sum(members) ** 2 - F.sum(members**2)) / 2).alias("pairs"),
        (F.sum(members) - F.sum(members**2) / F.sum(members)).alias("partners"),
        F.max_by("component", _with_tiebreaker(F.col("members"), F.col("draw"))).alias(
            "largest"
        ),
        F.array(F.max_by("central", "centrality"), F.max_by("drawn", "draw")).alias(
            "anchors"
        ),
    )
    return shingles.filter("classes > 1").drop("classes")


class _PrefixJoin:
    """A prefix-filtered similarity join over ranked sets that tracks the pairs already verified.

    A *posting* is a prefix ``shingle`` of a ``doc_id``, with the filter inputs in ``facts``.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self._sets, self._threshold = sets, threshold
        self._verified: DataFrame | None = None
        self._labels: DataFrame | None = None

    def _needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap for sets of the given sizes to meet the threshold."""
        return _ceil_product(self._threshold / (1 + self._threshold), size + other_size)

    def _may_link(self, one: Column, other: Column) -> Column:
        """Build the filter for two postings of a shingle. A true link passes at its first common shingle."""
        sizes = one["size"], other["size"]
        length_filter = F.least(*sizes) >= _ceil_product(
            self._threshold, F.greatest(*sizes)
        )
        position_filter = F.least(one["remaining"], other["remaining"]) >= self._needed(
            *sizes
        )
        # Each bit that differs between the bitmaps implies a shingle that is in only one set.
        hamming_distance = sum(
            F.bit_count(one[name].bitwiseXOR(other[name])) for name in PARITY_COLUMNS
        )
        parity_filter = one["n_shared"] + other[
            "n_shared"
        ] - hamming_distance >= 2 * self._needed(*sizes)
        return length_filter & position_filter & parity_filter

    def _prefix_postings(self) -> DataFrame:
        """Return postings that pass the positional filter against their shingle's smallest set."""
        n_shared = F.size("shared").alias("n_shared")
        prefix = F.slice(
            "shared", 1, n_shared - _ceil_product(self._threshold, F.col("size")) + 1
        )
        sets = self._sets.select(
            "doc_id", "size", *PARITY_COLUMNS, n_shared, prefix.alias("prefix")
        )
        remaining = (F.col("n_shared") - F.col("place")).alias("remaining")
        postings = sets.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        ).select(
            "shingle",
            "doc_id",
            F.struct("size", "n_shared", remaining, *PARITY_COLUMNS).alias("facts"),
        )
        joined = _join_group_aggregates(
            postings, ["shingle"], "inner", least=F.min("facts.size")
        )
        position_filter = F.col("facts.remaining") >= self._needed(
            F.col("facts.size"), F.col("least")
        )
        return stage(joined.filter(position_filter).select(postings.columns))

    def _still_open(
        self, postings: DataFrame, seed: int
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the postings of shingles that still span multiple classes, and their metrics.

        Each posting has the number of cross-class ``pairs`` for its shingle, an ``in_largest`` flag
        for that shingle's largest class, and an ``is_anchor`` flag. One anchor is the document in
        which the shingle has the earliest relative position, as is typical of the original of many
        copies. The other is chosen at random.
        """
        postings = postings.select("shingle", "doc_id", "facts")
        if self._labels is None:
            labelled = postings.withColumn("component", F.col("doc_id"))
            classes = _init_singleton_classes(labelled, seed)
        else:
            labelled = postings.join(self._labels.hint("merge"), "doc_id", "left")
            labelled = labelled.withColumn(
                "component", F.coalesce("component", "doc_id")
            )
            classes = _merge_classes(_init_singleton_classes(labelled, seed))
        shingles = _find_multi_class_shingles(classes).hint("merge")
        unresolved = HotKeys.of(postings, ["shingle"]).join(
            labelled, shingles, "doc_id"
        )
        flags = {
            "in_largest": F.col("component") == F.col("largest"),
            "is_anchor": F.array_contains("anchors", F.col("doc_id")),
        }
        unresolved = unresolved.withColumns(flags).drop("largest", "anchors")
        return stage_with_metrics(
            unresolved, postings=F.count("*"), pairs=F.sum("partners") / 2
        )

    def _candidates(self, postings: DataFrame, right_filter: Column) -> DataFrame:
        """Join postings on shingle to those matching ``right_filter``, then filter the pairs."""
        other = F.struct("doc_id", "component", "facts").alias("other")
        right = postings.filter(right_filter).select("shingle", other)
        joined = bucket_join(postings, right, ["shingle"], "doc_id")
        components_differ = F.col("component") != F.col("other.component")
        return joined.filter(
            components_differ & self._may_link(F.col("facts"), F.col("other.facts"))
        )

    def _anchor_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each document with at most two anchors, from its shingles with the most pairs."""
        sort_order = F.desc("pairs"), "shingle", "other.doc_id"
        anchor_rank = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(*sort_order)
        )
        pairs = self._candidates(postings, F.col("is_anchor"))
        return pairs.withColumn("choice", anchor_rank).filter(
            F.col("choice") <= _ANCHORS
        )

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all candidates. A shingle's largest class stays on one side to avoid a self-join."""
        pairs = self._candidates(postings, ~F.col("in_largest"))
        return pairs.filter("in_largest OR doc_id < other.doc_id")

    def _verify(self, candidates: DataFrame) -> bool:
        """Verify the candidate pairs not yet checked, and return whether there were any."""
        ids = "doc_id", "other.doc_id"
        pairs = candidates.select(
            F.least(*ids).alias("src"), F.greatest(*ids).alias("dst")
        )
        pairs = pairs.distinct()
        if self._verified is not None:
            pairs = pairs.join(
                self._verified.hint("merge"), ["src", "dst"], "left_anti"
            )
        pairs, metrics = stage_with_metrics(pairs, pairs=F.count("*"))
        if not metrics["pairs"]:
            return False

        @F.arrow_udf("boolean")
        def has_min_overlap(
            src_sets: pa.Array, dst_sets: pa.Array, needed: pa.Array
        ) -> pa.Array:
            sets = (
                [item.values.to_numpy() for item in side]
                for side in (src_sets, dst_sets)
            )
            return pa.array(map(overlap_reaches, *sets, needed.to_pylist()), pa.bool_())

        with_sets = pairs
        for join_key, other_key in permutations(pairs.columns):
            sets = self._sets.selectExpr(
                f"doc_id {join_key}", f"size {join_key}_size", f"shared {join_key}_set"
            )
            if metrics["pairs"] <= _MAX_BROADCAST_IDS:
                sets = sets.join(
                    F.broadcast(pairs.select(join_key)), join_key, "left_semi"
                )
            with_sets = HotKeys.of(pairs, [join_key]).join(
                with_sets, sets.hint("merge"), other_key
            )
        linked = has_min_overlap(
            "src_set", "dst_set", self._needed(F.col("src_size"), F.col("dst_size"))
        )
        verified = stage(with_sets.select("src", "dst", linked.alias("linked")))
        self._verified = (
            verified if self._verified is None else self._verified.union(verified)
        )
        return True

    def _merge(self, candidates: DataFrame) -> bool:
        """Merge the classes linked by the candidates, and return whether any candidate was new."""
        if has_new_pairs := self._verify(candidates):
            labels = connected_components(self._verified.filter("linked"))
            self._labels = stage(labels.withColumnRenamed("node", "doc_id"))
        return has_new_pairs

    def links(self) -> DataFrame:
        """Return all links, with the smaller id as ``src`` and the larger as ``dst``."""
        postings, _ = self._still_open(self._prefix_postings(), seed=0)
        if not self._verify(self._remaining_pairs(postings)):
            return empty_dataframe(postings.sparkSession, schema(src=LONG, dst=LONG))
        return self._verified.filter("linked").drop("linked")

    def labels(self) -> DataFrame | None:
        """Label each linked ``doc_id`` with an arbitrary member of its class as ``component``.

        Returns None if no pair passed the filters.
        """
        postings, metrics = self._still_open(self._prefix_postings(), seed=0)
        # Filtering this many pairs costs no more than the first anchor pass.
        pair_budget = _ANCHORS * metrics["postings"]
        for seed in count(1):
            n_pairs = metrics["pairs"]
            if n_pairs <= pair_budget or not self._merge(self._anchor_pairs(postings)):
                break
            postings, metrics = self._still_open(postings, seed)
            if metrics["pairs"] > (1 - _MIN_GAIN) * n_pairs:
                break
        if metrics["postings"]:
            self._merge(self._remaining_pairs(postings))
        return self._labels


def _group_identical_sets(corpus: ShingledCorpus) -> DataFrame:
    """Assign each document a ``leader``: the smallest id with an identical shingle set."""
    with_id = corpus.digests.filter("doc_id IS NOT NULL")
    is_consistent = [F.min(name) == F.max(name) for name in DIGEST_COLUMNS[1:]]
    docs = with_id.groupBy("doc_id", "home").agg(
        F.count("*").alias("n_rows"),
        *(F.max(name).alias(name) for name in DIGEST_COLUMNS),
        (is_consistent[0] & is_consistent[1] & (F.max("n_shingles") > 0)).alias(
            "takes_part"
        ),
    )
    joined = _join_group_aggregates(
        stage(docs), [*DIGEST_COLUMNS, "takes_part"], "left", least=F.min("doc_id")
    )
    leader = "coalesce(if(takes_part, least, NULL), doc_id) AS leader"
    return stage(
        joined.selectExpr(
            "doc_id", "home", "n_rows", "n_shingles", "takes_part", leader
        )
    )


def _prepare_prefix_join(
    docs: DataFrame, width: int, threshold: float
) -> tuple[ShingledCorpus, DataFrame, _PrefixJoin]:
    """Build the shingled corpus, its groups of identical sets, and the join over their leaders."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    corpus = ShingledCorpus(texts, width)
    groups = _group_identical_sets(corpus)
    sets = corpus.ranked_sets(
        groups.filter("takes_part AND doc_id = leader"), similarity
    )
    return corpus, groups, _PrefixJoin(sets, similarity)


def jaccard_links(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find the similar pairs underlying :func:`near_duplicate_classes`.

    Returns the links (``src``, ``dst``) between distinct sets, each identified by its smallest id,
    and a mapping from ``doc_id`` to that ``leader``. Unlike classes, links can far outnumber the
    documents.
    """
    _, groups, join = _prepare_prefix_join(docs, width, threshold)
    return join.links(), groups.select("doc_id", "leader")


def near_duplicate_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents that are linked, directly or transitively, by Jaccard similarity.

    A document's set is its distinct shingles of ``width`` words, with A to Z lowercased. A shorter
    text is one shingle. Two documents link if intersection over union is at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the class's smallest id) and ``n_rows``.

    - A null or blank text has an empty set and forms a singleton class.
    - Rows with the same id are one document, and ``n_rows`` counts them. If their sets differ,
      the id is never linked and reports the largest set size.
    - A row with a null id is never linked, and its ``component_id`` is null.
    - Texts are never truncated. Empty input returns no rows.
    """

    def compute_classes() -> DataFrame:
        corpus, groups, join = _prepare_prefix_join(docs, width, threshold)
        if (labels := join.labels()) is None:
            assigned = groups.withColumn("least", F.col("leader"))
        else:
            min_ids = _join_group_aggregates(
                labels, ["component"], "inner", least=F.min("doc_id")
            )
            min_ids = min_ids.select(F.col("doc_id").alias("leader"), "least")
            assigned = salted_join(groups, min_ids, ["leader"], "doc_id", "left")
        component = F.coalesce("least", "leader").alias("component_id")
        without_id = corpus.digests.filter("doc_id IS NULL")
        return assigned.select("doc_id", "n_shingles", component, "n_rows").union(
            without_id.select("doc_id", "n_shingles", F.lit(None), F.lit(1))
        )

    with changed_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage_result(docs.sparkSession, compute_classes)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each class of :func:`near_duplicate_classes`.

    All columns are preserved. Rows with a null id or no words are never linked, so they are kept.
    """
    classes = near_duplicate_classes(docs, width, threshold)
    duplicate_ids = classes.filter("doc_id <> component_id").select("doc_id")
    # The number of duplicates grows with the corpus, so never broadcast them.
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = salted_join(
        rows, duplicate_ids, ["doc_id"], "row.text", "left_anti"
    ).select("row.*")
    if not classes.filter("n_rows > 1").isEmpty():
        with_id = deduped.filter("doc_id IS NOT NULL").dropDuplicates(
            ["doc_id", "text"]
        )
        deduped = with_id.union(deduped.filter("doc_id IS NULL"))
    return deduped
