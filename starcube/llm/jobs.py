"""Jobs that run each operator on a directory of Parquet tables, hashing large output values.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm import byte_bpe, packing
from starcube.llm.language_id import fit_language_filters, identify_language
from starcube.llm.language_model import score_documents
from starcube.llm.simhash import find_near_duplicate_groups
from starcube.llm.substring_dedup import remove_duplicate_substrings
from starcube.llm.toxicity import fit_toxicity, score_toxicity
from starcube.llm.vector_search import quantize, top_inner_products
from starcube.runtime import ensure_parallelism

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
TOXICITY_THRESHOLD = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned across all cores even if it is one small file."""
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _is_held_out(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_dir: str | None = None, packed: bool = False
) -> DataFrame:
    """Tokenize each document, append the end token, and split into chunks that fit a sequence."""
    path = _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    encoded = byte_bpe.encode(
        documents, byte_bpe.Vocabulary.from_tokenizer_file(path), packed
    )
    end_token = F.lit(
        END_OF_DOCUMENT.to_bytes(4, "little") if packed else [END_OF_DOCUMENT]
    )
    terminated = encoded.select("doc_id", F.concat("ids", end_token).alias("ids"))
    return packing.split_into_chunks(terminated, SEQUENCE_TOKENS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans, returning word counts and a hash of the kept text."""
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), window=20
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Pitman-Yor model trained on six sevenths of them."""
    return score_documents(
        read_documents(spark, data_dir), learn_from=~_is_held_out(7, 2)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every 100th embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, training on three quarters of them."""
    documents = read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    filters = fit_language_filters(documents.where(~held_out))
    return identify_language(documents, filters).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode all documents with a multilingual vocabulary, decode them, and hash both results."""
    path = _resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    vocabulary = byte_bpe.Vocabulary.from_rank_file(path)
    encoded = byte_bpe.encode(read_documents(spark, data_dir), vocabulary, packed=True)
    return byte_bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return each chunk's position."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer_dir, packed=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_chunks(chunk_metadata, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity and find toxic spans, training on 2/3 of the labels."""
    documents = read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    return score_toxicity(documents, fit_toxicity(documents, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 3."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle=3, distance=3, seed=42
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
