"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns. See the operator docstrings for how
nulls, duplicate rows and empty inputs are handled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.jobs import (
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    read_documents,
    tokenize_and_chunk,
)
from starcube.llm.language_id import (
    UNDETERMINED,
    fit_language_filters,
    identify_language,
)
from starcube.llm.packing import pack_chunks
from starcube.llm.scratch import materialize
from starcube.llm.simhash import drop_near_duplicates
from starcube.llm.substring_dedup import remove_duplicate_substrings
from starcube.llm.toxicity import fit_toxicity, score_toxicity

# Minimum fraction of a text's n-grams that must match the predicted language.
MIN_LANGUAGE_SCORE = 0.5


def _filter_documents(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Score documents with ``score_fn``, filter on ``condition``, and return the original columns."""
    return (
        score_fn(docs.select("text", F.struct("*").alias("row")))
        .where(condition)
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    If no row has a language label, fall back to keeping every text that contains a letter.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return _filter_documents(
        docs, lambda df: identify_language(df, filters), is_known_language
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _filter_documents(
        docs,
        lambda df: score_toxicity(df, model),
        F.col("toxicity") < TOXICITY_THRESHOLD,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 3), keeping the first of each group."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans, and drop documents whose words are all removed.

    Null text becomes an empty string. If present, ``n_chars`` is recomputed from the new text.
    """
    passthrough_struct = F.struct("*").dropFields("text").alias("row")
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", passthrough_struct), window=20
    )
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_words").select(
        "row.*", "text"
    )
    if "n_chars" in docs.columns:
        filtered_df = filtered_df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return docs.limit(0).unionByName(filtered_df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per chunk with its ids, sequence and offset."""
    return pack_chunks(tokenize_and_chunk(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
