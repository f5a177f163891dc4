"""Predict an article's product family from its name and price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.model import MasterData
from starcube.runtime import ensure_parallelism, stage

# Every article has this feature, so its counts are the family sizes.
_ANY_ARTICLE = "*"

# Pseudo-count, in articles, that smooths a family's word frequencies towards the global ones.
_SMOOTHING = 10

_BROADCAST_FAMILIES = 100_000


def _build_labelled_features(master: MasterData) -> DataFrame:
    """Return each named article's word and price band features, and its family if resolvable."""
    groups = master.productgroupid.join(
        master.productfamilyid, "productfamilyid", "left_semi"
    )
    labels = groups.selectExpr("productgroupid", "productfamilyid AS actual_familyid")
    tokens = r"regexp_extract_all(lower(name), r'(?<![\p{L}\p{N}])\p{L}++(?!\p{N})', 0)"
    price_band = "concat('#', floor(log2(preis)))"
    extra_features = f"array('{_ANY_ARTICLE}', {price_band})"
    features = f"array_union({tokens}, array_compact({extra_features}))"
    return (
        master.articleid.where("name IS NOT NULL")
        .join(labels, "productgroupid", "left")
        .selectExpr("articleid", "actual_familyid", f"{features} AS features")
    )


def _count_features(articles: DataFrame) -> DataFrame:
    """Count labelled articles per (feature, family) pair, per feature and per family."""
    counts = stage(
        articles.where("actual_familyid IS NOT NULL")
        .selectExpr("actual_familyid AS family", "explode(features) AS feature")
        .groupBy("feature", "family")
        .agg(F.expr("count(*) AS with_both"))
    )
    per_feature = counts.groupBy("feature").agg(
        F.expr("sum(with_both) AS with_feature")
    )
    family_sizes = counts.where(f"feature = '{_ANY_ARTICLE}'")
    per_family = family_sizes.selectExpr("family", "with_both AS in_family")
    return stage(counts.join(per_feature, "feature").join(per_family, "family"))


def _join_feature_counts(articles: DataFrame) -> DataFrame:
    """Explode each article's features and join them to their per-family counts.

    The feature shared by all articles would be a hot key, so its few counts are broadcast.
    """
    counts = _count_features(articles)
    is_shared = F.col("feature") == _ANY_ARTICLE
    family_sizes = counts.where(is_shared)
    if family_sizes.count() <= _BROADCAST_FAMILIES:
        family_sizes = F.broadcast(family_sizes)
    features = ensure_parallelism(articles).selectExpr(
        "*", "size(features) - 1 AS clues", "explode(features) AS feature"
    )
    regular_features = features.where(~is_shared).join(counts, "feature")
    return regular_features.union(
        features.where(is_shared).join(family_sizes, "feature")
    )


def classify_articles(master: MasterData) -> DataFrame:
    """Predict each named article's family with naive Bayes, including the prediction's probability.

    Predictions are leave-one-out. The model consists of counts, so subtracting an article's own
    contribution gives exactly the model trained on all other articles, without refitting.
    """
    articles = stage(_build_labelled_features(master))
    labelled_count = articles.where("actual_familyid IS NOT NULL").count()
    leave_one_out_counts = (
        _join_feature_counts(articles)
        .selectExpr(
            "articleid",
            "family",
            "feature",
            "clues",
            "with_both - int(family <=> actual_familyid) AS with_both",
            "in_family - int(family <=> actual_familyid) AS in_family",
            "with_feature - int(actual_familyid IS NOT NULL) AS with_feature",
            f"{labelled_count} - int(actual_familyid IS NOT NULL) AS trained",
        )
        .where("with_both > 0")
    )
    # Log-likelihood gain relative to a family without the feature, so zero counts need no row.
    gain = f"ln(1 + with_both / ({_SMOOTHING} * with_feature / trained))"
    scores = (
        leave_one_out_counts.groupBy("articleid", "family", "clues", "in_family")
        .agg(F.expr(f"sum(IF(feature = '{_ANY_ARTICLE}', 0, {gain})) AS gain"))
        .selectExpr(
            "*", f"ln(in_family) + gain - clues * ln(in_family + {_SMOOTHING}) AS score"
        )
        .selectExpr(
            "*", "exp(score - max(score) OVER (PARTITION BY articleid)) AS odds"
        )
    )
    predictions = scores.groupBy("articleid").agg(
        F.expr("min(IF(odds = 1, family, NULL)) AS predicted_familyid"),
        F.expr("1 / sum(odds) AS confidence"),
    )
    return articles.drop("features").join(predictions, "articleid", "left")


def classification_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled articles and the fraction predicted correctly."""
    return predictions.selectExpr(
        "count(actual_familyid) AS labelled_rows",
        "try_divide(count_if(predicted_familyid = actual_familyid), labelled_rows) AS accuracy",
    )
