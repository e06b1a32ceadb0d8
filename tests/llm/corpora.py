"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size draw host row place words count path paths score component_id n_words n_shingles "
    "sections prediction secrets length piece offset list cell bound rank copies weight "
    "source_key share _salt"
).split()
SYLLABLES = {
    "en": "th he in er an ing wh ed ly ou".split(),
    "de": "sch ung keit ü ä ß ei ch ver zu".split(),
    "es": "ción ñ ado ez os as rr í ó que".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}


def prose(n_words: int, seed: int, lang: str = "en") -> str:
    """Generate ``n_words`` random words from a language's syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "12 345",
        "nul\0inside no\xa0break  em 😀 é İK\n\n  indented \n",
        "a" * 20_000,
        prose(30_000, seed=99),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicts: bool = True
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Trailing fields are optional."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA)),
        add_conflicts,
    )


def with_conflicting_columns(df: DataFrame, add_conflicts: bool = True) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS * add_conflicts, F.lit("other"))
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Enumerate the given and edge-case texts, then add a duplicate first row and a null-id row."""
    rows = list(enumerate([*texts, *make_edge_case_texts()]))
    return [*rows, rows[0], (None, rows[0][1])]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
