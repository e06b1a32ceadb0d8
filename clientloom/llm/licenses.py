"""Detect licence texts in documents by diagonal voting.

Each n-gram of k words in a document is joined on its hash to the template n-grams. A *hit* at word
d of the document and word t of the template votes for the diagonal d - t. A verbatim copy puts all
its votes on one diagonal; each inserted or deleted word shifts later votes to an adjacent one.
Neighbouring diagonals are therefore merged into a band, and each band's span is then verified.

An n-gram with a word outside the template vocabulary cannot match, so it is pruned before being built.
"""

import operator
import re
from collections.abc import Callable, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientloom.llm.columns import let, split_words
from clientloom.llm.license_templates import TEMPLATES, Template
from clientloom.operators.sizes import ensure_parallelism
from clientloom.sources.collections import dataframe_from_columns
from clientloom.sources.scratch import stage

# Listed individually: Java regexes use a lookup table for single characters but test ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"
# The templates are broadcast. This limit fits every licence in common use many times over.
MAX_TEMPLATE_CHARS = 4_000_000


def _split_words(text: str) -> Column:
    return split_words(text, WORD)


def _is_first_position() -> Column:
    return F.zeroifnull("place") == 0


def _grams(
    texts: DataFrame, k: int, is_wanted: Callable[[Column], Column] = F.isnotnull
) -> DataFrame:
    """Explode ``text`` into one row per n-gram of k words that all pass ``is_wanted``.

    Adds the ``gram``, its ``hash``, its position ``place`` and the text's ``n_words``. Each text's
    first row is always kept, with a null gram if no qualifying n-gram starts there.
    """

    def build_ngrams(words: Column) -> Column:
        def build_ngram_at(word: Column, position: Column) -> Column:
            tokens = [
                word,
                *(F.get(words, position + offset) for offset in range(1, k)),
            ]
            return F.when(
                reduce(operator.and_, map(is_wanted, tokens)), F.concat_ws(" ", *tokens)
            )

        return F.transform(words, build_ngram_at)

    other_columns = [name for name in texts.columns if name != "text"]
    with_ngrams = texts.select(
        *other_columns, let(_split_words("text"), build_ngrams).alias("grams")
    )
    with_counts = with_ngrams.withColumn("n_words", F.size("grams"))
    ngrams = with_counts.select(
        *other_columns, "n_words", F.posexplode_outer("grams").alias("place", "gram")
    )
    filtered = ngrams.filter(F.isnotnull("gram") | _is_first_position())
    lowercased = filtered.withColumn(
        "gram", F.translate("gram", ascii_uppercase, ascii_lowercase)
    )
    return lowercased.withColumn("hash", F.xxhash64("gram"))


def _build_word_filter(templates: Sequence[Template]) -> Callable[[Column], Column]:
    """Build a predicate that accepts every template word, ignoring ASCII case.

    For non-ASCII words ``lower`` depends on the JVM locale, so they are accepted by byte length.
    False positives are harmless, as their n-grams have no match in the join.
    """
    words = {word for template in templates for word in re.findall(WORD, template.text)}
    ascii_words = list(
        map(F.lit, sorted({word.lower() for word in words if word.isascii()}))
    )
    byte_lengths = sorted({len(word.encode()) for word in words if not word.isascii()})
    return lambda word: F.lower(word).isin(ascii_words) | F.octet_length(word).isin(
        byte_lengths
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"There must be templates, of {MAX_TEMPLATE_CHARS} characters at most"
        )
    labels, texts, exact = zip(*templates)
    df = dataframe_from_columns(
        spark, template=range(len(texts)), label=labels, exact=exact, text=texts
    )
    renames = {"n_words": "length", "place": "template_place", "gram": "template_gram"}
    ngrams = _grams(df, k).withColumnsRenamed(renames)
    if short_template := ngrams.filter("template_gram IS NULL").first():
        raise ValueError(
            f"A template for {short_template.label} has fewer than {k} words"
        )
    return ngrams


def _merge_diagonal_bands(hits: DataFrame, slack: int) -> DataFrame:
    """Sum the votes by diagonal, and merge diagonals that lie within ``slack`` of each other."""
    keys = ["row", "template", "label", "exact", "length"]
    diagonals = hits.groupBy(*keys, F.expr("place - template_place AS diagonal")).agg(
        F.count("*").alias("votes"),
        F.collect_list(F.struct("place", "template_place", "is_equal")).alias("hits"),
    )
    window = Window.partitionBy(*keys).orderBy("diagonal")
    max_gap = F.when(F.col("exact"), 0).otherwise(
        F.least(F.lit(slack), F.col("length") / 4)
    )
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    flagged = diagonals.withColumn("is_first", is_band_start)
    banded = flagged.withColumn("band", F.count_if("is_first").over(window))
    all_hits = F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    return banded.groupBy(*keys, "band").agg(F.sum("votes").alias("votes"), all_hits)


def _align_hits(hits: Column, k: int) -> Column:
    """Chain the hits of a band that match exactly and advance in both document and template.

    Returns the chain's ``start`` and ``end`` in the document, and the ``matched`` word count.
    """

    def build_chain(
        start: Column, end: Column, template_end: Column, matched: Column
    ) -> Column:
        fields = {
            "start": start,
            "end": end,
            "template_end": template_end,
            "matched": matched,
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def extend_chain(acc: Column, hit: Column) -> Column:
        end = hit["place"] + k
        template_end = hit["template_place"] + k
        n_new_words = F.least(
            F.lit(k), end - acc["end"], template_end - acc["template_end"]
        )
        start = F.coalesce(acc["start"], hit["place"])
        extended = build_chain(start, end, template_end, acc["matched"] + n_new_words)
        return F.when(hit["is_equal"] & (n_new_words > 0), extended).otherwise(acc)

    return F.aggregate(
        hits, build_chain(F.lit(None), F.lit(0), F.lit(0), F.lit(0)), extend_chain
    )


def _verified(bands: DataFrame, k: int, min_score: float) -> DataFrame:
    threshold = F.when(F.col("exact"), 1.0).otherwise(min_score)
    candidates = bands.filter(k * F.col("votes") >= threshold * F.col("length"))
    aligned = candidates.select("*", F.inline(F.array(_align_hits(F.col("hits"), k))))
    score = F.col("matched") / F.greatest("length", F.col("end") - F.col("start"))
    return (
        aligned.withColumn("score", score)
        .filter(F.col("score") >= threshold)
        .drop("hits")
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the highest-scoring of overlapping fuzzy matches, such as those of related licences."""
    window = Window.partitionBy("row", "exact").orderBy("start", "template", "band")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = matches.withColumn(
        "is_first", (F.col("start") + F.col("end")) / 2 >= prev_max_end
    )
    passages = flagged.withColumn("passage", F.count_if("is_first").over(window))
    best_score = F.max("score").over(Window.partitionBy("row", "exact", "passage"))
    return passages.withColumn("best", best_score).filter("exact OR score = best")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    slack: int = 8,
    min_score: float = 0.8,
) -> DataFrame:
    """Scan each ``text`` for templates, returning ``doc_id``, ``n_words`` and ``matches``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Each match
    has ``start`` and exclusive ``end`` word offsets, the ``template`` index and its ``label``, and
    a ``score``: the matched word count divided by the length of the template or the span, whichever
    is longer. Exact templates need a score of 1, others ``min_score``. Matches are sorted by start.

    - A null or empty text, or one with fewer than ``k`` words, has no matches.
    - Texts are never truncated, and every occurrence of a notice is reported.
    - Overlapping matches with equal scores are all reported.
    - Each input row yields one row, including duplicates and null ids.
    """
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, k)
    df = ensure_parallelism(docs.select("doc_id", "text"), "doc_id")
    with_row_id = df.withColumn("row", F.monotonically_increasing_id())
    ngrams = _grams(with_row_id, k, _build_word_filter(templates))
    joined = ngrams.join(F.broadcast(template_ngrams), "hash", "left")
    # Keep each document's first row even without a hit, so one scan also yields its word count.
    is_hit = F.col("template").isNotNull()
    is_first_row = _is_first_position()
    filtered = joined.filter(is_hit | is_first_row).withColumn(
        "is_equal", F.expr("gram = template_gram")
    )
    filtered = stage(filtered.drop("hash", "gram", "template_gram"))

    hits = filtered.filter(is_hit).repartition("row")
    matches = _resolve_overlapping_matches(
        _verified(_merge_diagonal_bands(hits, slack), k, min_score)
    )
    match = F.struct("start", "end", "template", "label", "score")
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    word_counts = (
        filtered.filter(is_first_row)
        .select("row", "doc_id", "n_words")
        .dropDuplicates(["row"])
    )
    return word_counts.join(matches_by_row.hint("merge"), "row", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("matches", F.array()).alias("matches"),
    )
