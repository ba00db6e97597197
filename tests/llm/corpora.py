"""Small test corpora and related helpers. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from vanewatch.llm.tables import TABLE_SCHEMAS
from vanewatch.sources.tables import get_table_path

# Make Hypothesis generate the same examples on every run, regardless of machine load.
deterministic_settings = settings(
    derandomize=True, deadline=None, suppress_health_check=[HealthCheck.too_slow]
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "score",
    "kept",
    "digest",
    "count",
    "node",
    "host",
    "toxic",
    "_salt",
    "_rows",
    "a.b",
)

# Synthetic edge cases: null and duplicate ids, empty and very long texts, and unusual whitespace and characters.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "a repeated row of a few more words"),
    (5, "a repeated row of a few more words"),
    (None, "a row without an id"),
    (None, None),
    (
        -7,
        "ÉCOLE ΟΔΟΣ J̌ é ́ no break \x00 \x1f   漢字 🙂 ▁ <|endoftext|> <s> it's  12",
    ),
    (2**62, " ".join(f"word{i % 9_973}" for i in range(60_000))),
    (9, "x" * 5_000),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES], "*"
    )


def prose(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    syllables = ("ka", "lo", "mi", "ren", "tu", "sha", "ve", "or", "pli", "dan")
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks
    )


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    column_values = pq.read_table(
        get_table_path(data_dir, table), columns=list(columns)
    ).to_pydict()
    return list(zip(*column_values.values(), strict=True))


def run_corpus_sql(
    sql: str, data_dir: str, **extra_tables: dict
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the corpus tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{get_table_path(data_dir, name)}')"
            )
        for name, columns in extra_tables.items():
            connection.register(name, pa.table(columns))
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()
