"""Queries that run each operator on its full input table in a data directory, with production settings.

Where a result can be expressed in SQL, the equivalent DuckDB statement is defined next to the query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.llm.capture_index import build_capture_index
from vanewatch.llm.exact_dedup import find_exact_duplicates
from vanewatch.llm.extraction import extract_articles
from vanewatch.llm.hamming_search import find_nearest_codes, sign_code
from vanewatch.llm.near_dedup import find_near_duplicates
from vanewatch.llm.packing import PackingConfig, pack_documents
from vanewatch.llm.pieces import SentencePieces, encode_texts
from vanewatch.llm.tables import held_out, read_corpus_table
from vanewatch.llm.tasks import select_ids_and_texts
from vanewatch.llm.token_shards import read_token_shards, write_token_shards
from vanewatch.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from vanewatch.llm.unigram import WordCounts
from vanewatch.llm.vocabularies import JsonTokenizer, resolve_vocabulary_path
from vanewatch.llm.warc import write_archives
from vanewatch.sources.workspace import Workspace

_TOXICITY_FOLDS = 3
_LANGUAGE_MODEL_FOLDS = 5

_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
) AS words FROM documents
"""


def load_sentencepiece_model(tokenizer_dir: str | None = None) -> SentencePieces:
    """A BPE model of 32,000 pieces with byte fallback."""
    return SentencePieces.load(
        resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether decoding them reproduces the text."""
    texts_df = select_ids_and_texts(read_corpus_table(spark, data_dir, "documents"))
    encoded_df = encode_texts(
        texts_df, load_sentencepiece_model(), verified="round_trip"
    )
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def load_packing_config(tokenizer_dir: str | None = None) -> PackingConfig:
    """Load the packing config: word-level BPE, a 4,096-token context window and end-of-document token id 2."""
    return PackingConfig(
        JsonTokenizer.load(resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)),
        end_id=2,
        window=4_096,
    )


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary shards of packed token ids, then read back and return every sequence."""
    output_dir = Workspace(spark, "shards") / "tokens"
    write_token_shards(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir,
        load_packing_config(),
    )
    return read_token_shards(spark, output_dir)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed sequences, with a checksum of its token ids."""
    segments_df = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), load_packing_config()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third of them for evaluation."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(
        ~held_out(_TOXICITY_FOLDS)
    )
    return train_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scores_df = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        fit_toxicity_model(spark, data_dir),
    )
    return scores_df.select(
        "doc_id", held_out(_TOXICITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, marking the largest `doc_id` in each group as kept."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components at Jaccard similarity >= 0.75, marking the smallest `doc_id` as kept."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE texts AS ({_WORDS_SQL}),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[at_word:at_word + 4], ' ')
                                    FOR at_word IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n >= 75 * (one.n_shingles + other.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


# Covers all columns of `language_model_scores` except those produced by the language model itself.
# DuckDB has no CRC-32 function, so the statement requires a precomputed `folds(doc_id, held_out)` table.
UNIGRAM_SCORES_SQL = f"""
WITH texts AS ({_WORDS_SQL}),
tokens AS (SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token FROM texts JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign-bit Hamming distance for each embedding whose id is divisible by 100."""
    codes_df = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", sign_code("embedding").alias("code")
    )
    return find_nearest_codes(
        codes_df.where(F.col("vec_id") % 100 == 0).withColumnRenamed(
            "vec_id", "query_id"
        ),
        codes_df,
        k=10,
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, then read back and return each record with its position in the capture index."""
    output_dir = Workspace(spark, "archives") / "warc"
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(spark, output_dir).select(
        *record_cols, "url_key", "date", "position", "capture_no"
    )


# Covers the columns of `archived_captures` that do not come from the capture index.
ARCHIVED_RECORDS_SQL = """
SELECT page_id, payload_bytes, payload_digest, if(response = page_id, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
             if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS response
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing boilerplate such as site templates, menus, ads and comments."""
    articles_df = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))
