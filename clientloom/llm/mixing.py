"""Mix sources to target weights using capped water-filling. No Python UDFs.

Each source is allocated a share of the word budget proportional to its weight, capped at a maximum
number of epochs. A capped source's shortfall is redistributed to the others. A source allocated 1.3
epochs contributes every document once, plus a seeded sample of documents totalling 0.3 of its words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientloom.llm.columns import null_safe_key, split_words
from clientloom.operators.ordered import with_position
from clientloom.operators.sizes import ensure_parallelism
from clientloom.operators.skew import skew_aware_join
from clientloom.sources.scratch import stage, stage_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

_DRAW_BITS, _RANGE_BITS = 62, 12
_SOURCE, _SHARE = "source_key", "share"


def _sampling_key(seed: int) -> Column:
    """Return a seeded hash that orders documents for sampling, independent of partitioning."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    name = F.col(_SOURCE)["value"]
    if isinstance(weights, Mapping):
        cases = (
            F.when(name.eqNullSafe(key), float(weight))
            for key, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    keyed = stage(
        sources.withColumns({"all": F.lit(0), "unnamed": name.isNull(), "name": name})
    )
    index = (F.col("position") - 1) % len(weights)
    weight = F.get(
        F.lit([float(weight) for weight in weights]), index.cast("int")
    ).alias("weight")
    return with_position(keyed, ["all"], ["unnamed", "name"]).select(
        *sources.columns, weight
    )


def solve_water_filling_level(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Return the words per unit of ``weight`` at which the capped sources fill the budget.

    Each iteration caps the sources that reach their limit and redistributes the excess to the rest.
    If the caps sum to less than the budget, returns a level at which every source is capped.
    """
    cap = max_epochs * F.col("source_size").cast("double")
    level = 0.0
    while True:
        is_capped = level * F.col("weight") >= cap
        totals = F.sum(F.when(is_capped, cap)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*totals).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _find_sampling_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's sampling key cutoff, ``last_draw``, for a partial epoch of ``rest`` words.

    Word counts are aggregated into key range buckets, so only the bucket containing the cutoff is
    sorted. The document that crosses the cutoff is included if more than half of it is needed.
    """

    def preceding_size(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(_SOURCE).orderBy(order_col)
        ) - F.col("size")

    shift = _DRAW_BITS - _RANGE_BITS
    size = F.sum("size").alias("size")
    bucketed = doc_sizes.withColumn("range", F.shiftright("draw", shift))
    bucket_sizes = (
        bucketed.groupBy(_SOURCE, "range")
        .agg(size)
        .join(sources.hint("merge"), _SOURCE)
    )
    remaining = bucket_sizes.select(
        _SOURCE,
        "range",
        "size",
        (F.col("rest") - preceding_size("range")).alias("rest"),
    )
    cutoff_buckets = remaining.filter("rest > 0 AND rest <= size").drop("size")
    candidates = bucketed.join(cutoff_buckets.hint("merge"), [_SOURCE, "range"])
    key_sizes = candidates.groupBy(_SOURCE, "range", "rest", "draw").agg(size)
    is_sampled = preceding_size("draw") + F.col("size") / 2 < F.col("rest")
    cutoff = F.when(is_sampled, F.col("draw")).otherwise(
        F.shiftleft("range", shift) - 1
    )
    by_source = key_sizes.select(_SOURCE, cutoff.alias("taken")).groupBy(_SOURCE)
    return by_source.agg(F.max("taken").alias("last_draw"))


@dataclass(frozen=True)
class Mix:
    """A mixing plan for a table of documents; see :func:`plan_mix`."""

    _docs: DataFrame
    _sized: DataFrame
    _shares: DataFrame
    _seed: int

    @staticmethod
    def _copies(sampling_key: Column) -> Column:
        share = F.col(_SHARE)
        return share["epochs"] + F.when(
            sampling_key <= share["last_draw"], 1
        ).otherwise(0)

    def repetitions(self) -> DataFrame:
        """Return each row's ``size``, source stats, ``copies`` and sampled words (``taken``)."""
        copies = self._copies(F.col("draw"))
        return skew_aware_join(self._sized, self._shares, [_SOURCE], "draw").select(
            "doc_id",
            F.col(_SOURCE)["value"].alias("source"),
            "size",
            *(
                F.col(_SHARE)[name].alias(name)
                for name in ("source_size", "weight", "target")
            ),
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, repeated as planned."""
        keys = null_safe_key("source").alias(_SOURCE), _sampling_key(self._seed).alias(
            "draw"
        )
        keyed = self._docs.select(*keys, F.struct("*").alias("row"))
        repeats = F.array_repeat(F.lit(0), self._copies(F.col("draw")).cast("int"))
        joined = skew_aware_join(keyed, self._shares, [_SOURCE], "draw")
        return joined.select("row", F.explode(repeats)).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``doc_id``, ``source``, ``text`` rows with ``budget_share`` times their words.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is assigned
    round-robin to the sources in code point order. Each source is capped at ``max_epochs`` times
    its word count and is within half a document of its target. The mix is deterministic per seed.

    - Null or blank text has zero words, and a source with zero words gets no allocation.
    - Rows with a null source form one source, sorted last. A null id is treated like any other id.
    - Rows with the same id and text are all counted, and are sampled together as one document.
    - If the caps can't fill the budget, the mix is smaller. Empty input produces an empty mix.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget_share, max_epochs) < 0:
        raise ValueError(
            "There must be weights, and neither they nor the limits may be negative"
        )
    df = ensure_parallelism(
        docs.select("doc_id", "text", null_safe_key("source").alias(_SOURCE)), "doc_id"
    )
    size = F.size(split_words("text")).cast("long").alias("size")
    doc_sizes, metrics = stage_with_metrics(
        df.select("doc_id", _SOURCE, size, _sampling_key(seed).alias("draw")),
        words=F.sum("size"),
    )
    source_sizes = doc_sizes.groupBy(_SOURCE).agg(F.sum("size").alias("source_size"))
    sources = stage(_with_weights(source_sizes, weights))
    level = solve_water_filling_level(
        sources, budget_share * metrics["words"], max_epochs
    )

    source_size = F.col("source_size").cast("double")
    target = F.least(level * F.col("weight"), max_epochs * source_size)
    epochs = F.zeroifnull(F.floor(F.try_divide(target, source_size)))
    allocation_cols = {
        "target": target,
        "epochs": epochs,
        "rest": target - epochs * source_size,
    }
    sources = sources.withColumns(allocation_cols)
    share = F.struct("source_size", "weight", "target", "epochs", "last_draw").alias(
        _SHARE
    )
    shares = sources.join(
        _find_sampling_cutoffs(doc_sizes, sources).hint("merge"), _SOURCE, "left"
    )
    return Mix(docs, doc_sizes, stage(shares.select(_SOURCE, share)), seed)
