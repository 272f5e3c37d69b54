"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``. Queries
that train a model hold out one fold of the documents and flag those rows, so the output can be used for evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restitch.llm.decontamination import find_matches, summarize_matches
from restitch.llm.embedding_dedup import group_embeddings
from restitch.llm.html_text import extract_main_text
from restitch.llm.language import identify_languages, train_language_model
from restitch.llm.lm_scoring import score_texts, train_text_model
from restitch.llm.packing import pack_pieces
from restitch.llm.postings import PositionalIndex
from restitch.llm.quality import QualityModel, score_quality, train_quality_model
from restitch.llm.sharding import assign_shards, fit_shard_tree
from restitch.llm.simhash import group_near_duplicates
from restitch.llm.tokens import tokenize_into_segments
from restitch.llm.toxicity import score_toxicity, train_lexicon
from restitch.storage.workspace import materialize

NUM_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
ID_BYTES = 8

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5

# (number of folds, held-out fold index) for each model.
LANGUAGE_FOLD = (4, 2)
TEXT_MODEL_FOLD = (7, 2)
TOXICITY_FOLD = (4, 2)
QUALITY_FOLD = (3, 1)

# DuckDB SQL equivalent of `benchmark_contamination` that does not use an index.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), hits AS (
    SELECT d.id AS doc_id, CAST(w.id AS VARCHAR) AS item, unnest(range(d.place, d.place + len(w.run))) AS place
    FROM ahead d JOIN ahead w ON d.word = w.word AND d.run[1:len(w.run)] = w.run
    WHERE NOT d.is_item AND w.is_item AND len(w.run) = least(w.size, 10)
)
SELECT t.id AS doc_id, any_value(len(t.words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items, sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts t LEFT JOIN hits ON hits.doc_id = t.id
WHERE NOT t.is_item
GROUP BY t.id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of ``doc_id`` cast to string. Null ids are in no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, with a checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    pieces = tokenize_into_segments(
        documents, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def build_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on labelled documents outside the held-out fold."""
    return train_quality_model(
        documents,
        _read_training_labels(
            documents.sparkSession, data_dir, "quality", QUALITY_FOLD
        ),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes and clustered by language, source and length.

    ``law`` names the balancing metric. ``grown_shard`` is null because shard boundaries are data-dependent, so adding
    a shard moves them.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ID_BYTES).alias(
        "size"
    )
    documents = read_table(spark, data_dir, "documents")
    document_sizes = materialize(
        documents.select("doc_id", size, _text_checksum(), *SHARD_DIMENSIONS),
        "document-sizes",
    )
    sharded = assign_shards(
        document_sizes,
        fit_shard_tree(document_sizes, SHARD_DIMENSIONS, shards=NUM_SHARDS),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    model = train_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in characters."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and hash the matching item ids."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    summary = summarize_matches(
        index, find_matches(index, read_table(spark, data_dir, "benchmark"))
    )
    return summary.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum instead of its token ids."""
    pieces = build_token_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    return pack_pieces(materialize(pieces, "pieces"), SEQUENCE_LENGTH)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under the unigram and neural models, both trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TEXT_MODEL_FOLD)
    model = train_text_model(documents.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_texts(documents, model)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on three quarters of the labels."""
    documents = read_table(spark, data_dir, "documents")
    lexicon = train_lexicon(
        documents, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return _apply_threshold(
        score_toxicity(documents, lexicon), TOXICITY_FOLD, TOXICITY_THRESHOLD
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a discriminant model trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    return _apply_threshold(
        score_quality(documents, build_quality_model(documents, data_dir)),
        QUALITY_FOLD,
        QUALITY_THRESHOLD,
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count (cosine similarity >= 0.95), duplicate group and keep flag."""
    return group_embeddings(read_table(spark, data_dir, "embeddings"))


def _read_training_labels(
    spark: SparkSession,
    data_dir: str,
    label_column: str,
    held_out_fold: tuple[int, int],
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*held_out_fold))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _apply_threshold(
    scored: DataFrame, held_out_fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(*held_out_fold), "score", predicted)


def _text_checksum() -> Column:
    """Return the CRC-32 of the text's bytes, treating null as an empty string."""
    return F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
