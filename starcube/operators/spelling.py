"""Match misspelled article names by exact edit distance, without an all-pairs comparison."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.text import folded
from starcube.operators.components import connected_components
from starcube.operators.feed_quality import find_unmatched_sales
from starcube.operators.joins import join_lookup
from starcube.runtime import (
    checkpoint,
    in_all_tasks,
    run_concurrently,
    ensure_parallelism,
    stage,
)

# A bucket that would need more comparisons per name than this is split further.
COMPARISONS_PER_NAME = 50

# A bucket's query names are distributed across tasks in chunks of about this size.
_QUERY_NAMES_PER_CHUNK = 500


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-bucket per segment and remove that segment from ``rest``.

    A known name's ``rest``, of length ``width``, is split into ``max_edits + 1`` segments. Any
    match must contain at least one segment unchanged, at a bounded shift; see Li, Deng, Wang
    and Feng, "Pass-Join" (2011). A query name is therefore emitted once for each possible shift.
    """
    num_segments = max_edits + 1
    length_diff = "length(rest) - width"
    shifts_expr = f"""IF(is_known, array(0), sequence(
        greatest(-part, {length_diff} - ({max_edits} - part)),
        least(part, {length_diff} + ({max_edits} - part))))"""
    return (
        entries.selectExpr("*", f"explode(sequence(0, {max_edits})) AS part")
        .selectExpr("*", f"explode({shifts_expr}) AS shift")
        .selectExpr(
            "*",
            f"int(part * width div {num_segments}) + shift AS start",
            f"int((part + 1) * width div {num_segments} - part * width div {num_segments}) AS size",
        )
        .where("start >= 0 AND start + size <= length(rest)")
        .selectExpr(
            "name",
            "is_known",
            "xxhash64(bucket, part, substr(rest, start + 1, size)) AS bucket",
            "width - size AS width",
            "concat(left(rest, start), substr(rest, start + size + 1)) AS rest",
        )
    )


def meet_in_buckets(entries: DataFrame) -> DataFrame:
    """Join query entries to known entries by bucket, adding ``known_name`` and ``other``.

    Skewed buckets, such as those for a common brand, are salted: their many query names are split
    into chunks, and their few known names are replicated to each chunk.
    """
    queries = entries.where("NOT is_known").select("bucket", "name", "rest")
    known = entries.where("is_known").selectExpr(
        "bucket", "name AS known_name", "rest AS other"
    )
    extra_chunks = F.expr(f"count(*) div {_QUERY_NAMES_PER_CHUNK} AS more_parts")
    skewed_buckets = stage(
        queries.groupBy("bucket").agg(extra_chunks).where("more_parts > 0")
    )
    queries, known = (
        join_lookup(df, skewed_buckets, "bucket").fillna(0) for df in (queries, known)
    )
    salted_queries = queries.withColumn(
        "part", F.expr("pmod(xxhash64(name), more_parts + 1)")
    )
    replicated_known = known.withColumn(
        "part", F.expr("explode(sequence(0, more_parts))")
    )
    return in_all_tasks(salted_queries, "bucket", "part").join(
        replicated_known, ["bucket", "part"]
    )


def _compare_within_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the candidate pairs in each bucket that are at most ``max_edits`` apart.

    Names in a bucket differ only in ``rest``, so pairs are prefiltered on that column.
    """
    return (
        meet_in_buckets(entries)
        .where(f"levenshtein(rest, other, {max_edits}) >= 0")
        .select("name", "known_name")
        .distinct()
        .withColumn("distance", F.levenshtein("name", "known_name", max_edits))
        .where("distance >= 0")
    )


def match_names_by_edit_distance(
    queries: DataFrame,
    known: DataFrame,
    max_edits: int,
    comparisons_per_name: int = COMPARISONS_PER_NAME,
) -> DataFrame:
    """Return all ``(name, known_name)`` pairs with an edit ``distance`` of at most ``max_edits``.

    Names are bucketed by shared segment. Oversized buckets, such as those for a common brand, are
    split repeatedly on the remaining characters until they are small enough. No matches are missed.
    """
    widths_expr = (
        f"sequence(greatest(length(name) - {max_edits}, 0), length(name) + {max_edits})"
    )
    pending = (
        queries.selectExpr(
            "name", "false AS is_known", f"explode({widths_expr}) AS width"
        )
        .union(known.selectExpr("name", "true", "length(name)"))
        .selectExpr("*", "bigint(width) AS bucket", "name AS rest")
        .transform(in_all_tasks, "name")
    )
    is_oversized = f"double(count_if(is_known)) * count_if(NOT is_known) > {comparisons_per_name} * count(*)"
    final_entries = []
    while True:
        entries = checkpoint(_bucket_by_segment(pending, max_edits))
        oversized_buckets = checkpoint(
            entries.where(f"width > {max_edits}")
            .groupBy("bucket")
            .agg(F.expr(f"{is_oversized} AS is_crowded"))
            .where("is_crowded")
        )
        if oversized_buckets.isEmpty():
            final_entries.append(entries)
            break
        final_entries.append(entries.join(oversized_buckets, "bucket", "left_anti"))
        pending = entries.join(oversized_buckets, "bucket", "left_semi").distinct()
    return _compare_within_buckets(
        reduce(DataFrame.unionByName, final_entries), max_edits
    )


def suggest_article_matches(
    records: DataFrame, articles: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest known article for each unmatched name, ignoring case and spacing.

    ``ties`` counts the known articles at that distance, of which the first by name is suggested.
    """
    article_counts = records.groupBy("article").agg(F.expr("count(*) AS records"))
    unmatched, known_names = run_concurrently(
        records.sparkSession,
        lambda: stage(
            find_unmatched_sales(article_counts, articles, "article").withColumn(
                "name", folded("article")
            )
        ),
        lambda: stage(
            articles.groupBy(folded("article").alias("name")).agg(
                F.expr("min(article) AS suggestion"), F.expr("count(*) AS ties")
            )
        ),
    )
    best_matches = (
        match_names_by_edit_distance(
            unmatched.select("name").distinct(), known_names, max_edits
        )
        .join(known_names.withColumnRenamed("name", "known_name"), "known_name")
        .groupBy("name", "distance")
        .agg(F.expr("min(suggestion) AS suggestion"), F.expr("sum(ties) AS ties"))
        .groupBy("name")
        .agg(F.expr("min(struct(distance, suggestion, ties)) AS best"))
    )
    return unmatched.join(best_matches, "name", "left").selectExpr(
        "article AS name",
        "records",
        "best.suggestion",
        "best.distance",
        "coalesce(best.ties, 0) AS ties",
    )


def build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` between ``node`` ids to connect all distinct names one edit apart.

    Two names are one edit apart if and only if substituting or inserting a wildcard gives them the
    same pattern. Names that share a pattern, at most one per letter of the alphabet, are linked
    to a single representative rather than pairwise.
    """
    pattern_expr = (
        "concat(place, ':', left(name, place), substr(name, place + blanked + 1))"
    )
    return (
        names.selectExpr("node", "name", "explode(array(0, 1)) AS blanked")
        .where("length(name) >= blanked")
        .selectExpr("*", "explode(sequence(0, length(name) - blanked)) AS place")
        .selectExpr("node AS a", f"unhex(md5({pattern_expr})) AS pattern")
        .selectExpr("a", "max(a) OVER (PARTITION BY pattern) AS b")
        .where("a != b")
    )


def duplicate_article_clusters(articles: DataFrame) -> DataFrame:
    """Cluster master articles whose normalized names are connected by chains of single edits.

    The article with the highest id in each cluster is the surviving record.
    """
    normalized = articles.where("name IS NOT NULL").select(
        "articleid", folded("name").alias("name")
    )
    names = stage(
        normalized.groupBy("name").agg(
            F.expr("max(articleid) AS node"), F.expr("count(*) AS bearers")
        )
    )
    members = names.join(
        connected_components(build_one_edit_edges(ensure_parallelism(names))),
        "node",
        "left",
    )
    members = checkpoint(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.expr("max(node) AS survivor_id"), F.expr("sum(bearers) AS cluster_size")
    )
    return normalized.join(members.join(clusters, "component"), "name").select(
        "articleid", "survivor_id", "cluster_size"
    )
