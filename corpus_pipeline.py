"""Corpus pipeline: filter toxic documents, remove exact and near duplicates, then pack into training sequences.

Each stage consumes the previous stage's output. All stages except the last only filter rows of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession

from vanewatch.llm.exact_dedup import drop_exact_duplicates
from vanewatch.llm.near_dedup import drop_near_duplicates
from vanewatch.llm.packing import pack_documents
from vanewatch.llm.queries import fit_toxicity_model, load_packing_config
from vanewatch.llm.tables import read_corpus_table
from vanewatch.llm.toxicity import drop_toxic
from vanewatch.sources.workspace import materialize_to_temp_table


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a model fitted on the labelled data in `sf_dir`."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.75 on five-word shingles)."""
    return drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens and return each segment with its ids and position."""
    return pack_documents(docs, load_packing_config())


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_temp_table(stage(spark, docs, sf_dir))
    return docs
