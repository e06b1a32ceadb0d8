"""Queries that run each operator on a full table in an input directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.llm.html_extraction import extract_main_text
from clientloom.llm.jaccard import near_duplicate_classes
from clientloom.llm.language import identify_languages, train_language_model
from clientloom.llm.license_templates import BASE_PHRASES, TEMPLATES
from clientloom.llm.licenses import scan_licenses
from clientloom.llm.mixing import Mix, plan_mix
from clientloom.llm.neighbours import build_index
from clientloom.llm.packing import tokenize_and_split_documents, pack_pieces
from clientloom.llm.quality import apply_quality_rules
from clientloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from clientloom.llm.token_counts import count_tokens, line_sections

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def plan_production_mix(docs: DataFrame) -> Mix:
    """Plan a mix with round-robin weights 5, 2 and 1, a 150% word budget and at most two epochs."""
    return plan_mix(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence assignment, with a checksum in place of its token ids."""
    pieces = tokenize_and_split_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.8 on five-word shingles."""
    return near_duplicate_classes(read_table(spark, input_dir)).drop("n_rows")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, input_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_host")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using its source as the host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(read_table(spark, input_dir), "source")
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_rate", "host_blocked"
    )


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, input_dir, "embeddings")
    neighbours = build_index(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)
    return neighbours.sortWithinPartitions("query_id", "rank")


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(texts, ",")

    return scan_secrets(read_table(spark, input_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    plan_df = plan_production_mix(read_table(spark, input_dir)).repetitions()
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licences, best score and positions of the three base phrases."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    return scan_licenses(read_table(spark, input_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def section_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's tokens in total, in its first line and in each subsequent line."""
    counts_df = count_tokens(read_table(spark, input_dir), line_sections("text"))
    section_counts = F.col("sections.n_tokens")
    zero = F.lit(0).cast("long")
    return counts_df.select(
        "doc_id",
        "n_tokens",
        section_counts[0].alias("lead_tokens"),
        (F.col("n_tokens") - section_counts[0]).alias("body_tokens"),
        F.aggregate("sections.n_crossing", zero, lambda acc, n: acc + n).alias(
            "n_crossing"
        ),
        F.col("sections.start").alias("section_starts"),
        section_counts.alias("section_tokens"),
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, input_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predicted = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return one row per piece."""
    return build_packing_manifest(read_table(spark, input_dir))
