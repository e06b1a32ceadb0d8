"""Rule-based document quality filtering and host blocking. No Python UDFs.

If most of a host's documents fail, its remaining documents are rejected too. Each host's failure
rate is first shrunk towards the global rate, so a couple of bad pages don't block a small site.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientloom.llm.columns import WORD, let, null_safe_key, null_to_empty, split_words
from clientloom.operators.sizes import ensure_parallelism
from clientloom.operators.skew import skew_aware_join
from clientloom.sources.scratch import stage

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# Minimum and maximum prior strength, as a pseudo-count of documents per host.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for documents (counts or percentages) and for a host's smoothed failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions for length and word repetition, keyed by rule name."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return all failure conditions, keyed by rule name."""
        dup_line_threshold = self.max_dup_line_percent * F.col("n_lines")
        return self.base_failures() | {
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbol_percent * F.col("word_chars"),
            "repeated_lines": 100 * F.col("n_dup_lines") > dup_line_threshold,
        }


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given ascending start positions."""
    next_starts = F.slice(starts, 2, F.size(starts))
    lengths = F.zip_with(
        starts,
        next_starts,
        lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows. ``windows`` must be sorted."""

    def is_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by an 8-gram that occurs more than once in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def build_window(start: Column) -> Column:
        window = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(window.alias("words"), start.alias("start"))

    # Fast path: most texts have no repeats, and checking hashes is cheaper than sorting windows.
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    repeat_starts = let(
        F.sort_array(F.transform(starts, build_window)), _repeated_window_starts
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(let(repeat_starts, _count_covered_words))
    )


def _counts(**values: Column) -> Column:
    return F.struct(*(value.cast("long").alias(name) for name, value in values.items()))


def compute_text_metrics(docs: DataFrame, host: Column | str) -> DataFrame:
    """Return each row's ``doc_id``, ``host`` and the counts used by the quality rules."""
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_word_metrics(words: Column) -> Column:
        return _counts(
            n_words=F.size(words),
            word_chars=F.length(F.array_join(words, "")),
            n_symbols=F.regexp_count(text, F.lit(SYMBOL)),
            n_repeat_words=count_repeated_words(words),
        )

    def compute_line_metrics(lines: Column) -> Column:
        n_distinct = F.size(F.array_distinct(lines))
        return _counts(n_lines=F.size(lines), n_dup_lines=F.size(lines) - n_distinct)

    df = ensure_parallelism(
        docs.select("doc_id", "text", null_safe_key(host).alias("host")), "doc_id"
    )
    metrics = let(split_words(text), compute_word_metrics).alias("words"), let(
        lines, compute_line_metrics
    ).alias("lines")
    return df.select("doc_id", "host", *metrics).select(
        "doc_id", "host", "words.*", "lines.*"
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates and return its mean and strength.

    Uses the method of moments: the prior variance is the observed variance of the rates minus the
    sampling variance. ``hosts`` must have ``host_docs`` and ``host_failures`` columns.
    """
    n_docs = F.col("host_docs").cast("double")
    n_failures = F.col("host_failures").cast("double")
    sums = (
        F.sum(n_docs),
        F.sum(n_failures),
        F.sum(n_docs**2),
        F.sum(n_failures**2 / n_docs),
    )
    n_hosts, total, failed, squared_docs, weighted_squares = hosts.agg(
        F.count("*"), *sums
    ).first()
    mean = failed / total if n_hosts else 0.0
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    denominator = total - squared_docs / total - (n_hosts - 1) if n_hosts > 1 else 0
    if denominator <= 0 or mean in (0, 1):
        return mean, max_strength
    chi_squared = (weighted_squares - failed * mean) / (mean * (1 - mean))
    correlation = max(
        (chi_squared - (n_hosts - 1)) / denominator, 1 / (max_strength + 1)
    )
    return mean, max(1 / correlation - 1, min_strength)


def evaluate_hosts(rule_results: DataFrame, max_rate: float) -> DataFrame:
    """Return document and failure counts, smoothed failure rate and blocked flag per ``host``."""
    failures = F.count_if(F.size("failed_rules") > 0).alias("host_failures")
    hosts = stage(
        rule_results.groupBy("host").agg(F.count("*").alias("host_docs"), failures)
    )
    mean, strength = fit_beta_prior(hosts)
    rate = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumns({"host_rate": rate, "host_blocked": rate > max_rate})


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each ``doc_id``, ``text`` row on its text and the failure rate of its ``host``.

    Returns the text metrics, ``failed_rules``, ``base_failed`` (a length or word repetition rule
    failed), the host statistics, and ``kept`` (all rules passed and the host is not blocked).

    - Null or blank text has zero words and fails as too short. Long texts are not truncated.
    - Rows with a null host are grouped as one host. A value exactly at a threshold passes.
    - Every row is returned and counts towards its host, including duplicates and null ids.
    """
    failed_rules = [
        F.when(condition, name) for name, condition in rules.failures().items()
    ]
    result_cols = {
        "base_failed": F.greatest(*rules.base_failures().values()),
        "failed_rules": F.array_compact(F.array(*failed_rules)),
    }
    rule_results = stage(compute_text_metrics(docs, host)).withColumns(result_cols)
    joined = skew_aware_join(
        rule_results,
        evaluate_hosts(rule_results, rules.max_host_rate),
        ["host"],
        "doc_id",
    )
    is_kept = (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    return joined.withColumns({"host": F.col("host.value"), "kept": is_kept})
