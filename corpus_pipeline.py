"""From raw documents to packed training sequences, in five stages.

Each stage reads the previous stage's output and is written as Parquet before the next one starts.
Stages that are already complete in the output directory are skipped.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Until the last stage, extra columns pass through unchanged and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientloom.llm.jaccard import drop_near_duplicates
from clientloom.llm.language import in_known_languages, train_language_model
from clientloom.llm.queries import (
    build_packing_manifest,
    plan_production_mix,
    read_table,
)
from clientloom.llm.secret_scan import redact_secrets
from clientloom.session import start_session
from clientloom.sources import files
from clientloom.sources.scratch import create_scratch_dir, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled rows and drop texts that match no known language.

    Null texts and texts without letters are also dropped. Unlabelled rows are classified as usual.
    """
    return in_known_languages(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id and one copy of any repeated row.

    Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times to match the source weights.

    Upsampled rows keep their id. Null sources count as one source, and null texts have size zero.
    """
    return plan_production_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences. Null text yields only the EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def read_completed_stage(
    spark: SparkSession, output_dir: str, name: str
) -> DataFrame | None:
    """Return the output of a stage's successful attempt, or None if no attempt succeeded."""
    for attempt in files.list_dir(spark, f"{output_dir}/{name}"):
        if files.exists(spark, f"{output_dir}/{name}/{attempt}/_SUCCESS"):
            return spark.read.parquet(f"{output_dir}/{name}/{attempt}")
    return None


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Without an ``output_dir``, stages are written to a session-scoped scratch directory.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = read_table(spark, sf_dir)
    for name, transform in STAGES:
        if read_completed_stage(spark, output_dir, name) is None:
            attempt = len(files.list_dir(spark, f"{output_dir}/{name}")) + 1
            with scratch_scope():
                transform(spark, docs, sf_dir).write.parquet(
                    f"{output_dir}/{name}/{attempt}"
                )
        docs = read_completed_stage(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(start_session(), options.input_dir, options.output_dir)
