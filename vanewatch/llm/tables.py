"""Schemas and helpers for the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.sources.tables import read_files, get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its schema from `TABLE_SCHEMAS`."""
    return read_files(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def held_out(num_folds: int) -> Column:
    """Return a deterministic holdout flag, true for about 1 in `num_folds` ids. A null `doc_id` is never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)
