"""Test exact jobs that are hard to express in SQL against brute-force Python references."""

import csv
import itertools
from collections import Counter
from tests.building import parametrize_job
from tests.comparing import sorted_rows, table_to_tuples
from tests.naive import (
    find_connected_components,
    edit_distance,
    normalize_name,
    split_lines,
)


def _parse_member_names(text):
    lines = [line.replace("\r", "?") for line in split_lines(text)]
    return [
        tuple(next(csv.reader([line], delimiter=";", quotechar="|"))[1:3])
        for line in lines
    ]


@parametrize_job("transcode_feed_files", ["medium", "awkward", "empty"])
def test_selects_charset_matching_most_known_names(result, ask):
    shops = {shop for (shop,) in ask("SELECT shop FROM known_shops")}
    articles = {article for (article,) in ask("SELECT article FROM known_articles")}
    expected = []
    for file_id, content in ask("SELECT file_id, content FROM feed_files"):
        match_counts = {}
        for charset in ("ISO-8859-2", "UTF-8", "windows-1250"):
            try:
                names = _parse_member_names(content.decode(charset))
            except UnicodeDecodeError:
                continue
            pairs = (pair for pair in names if len(pair) == 2)
            match_counts[charset] = sum(
                shop in shops and name in articles for shop, name in pairs
            )
        best_charset = max(match_counts, key=match_counts.get)
        expected.append(
            (
                file_id,
                best_charset,
                len(names),
                match_counts[best_charset],
                match_counts["ISO-8859-2"],
            )
        )
    assert sorted(table_to_tuples(result)) == sorted(expected)


@parametrize_job("suggest_article_matches")
def test_suggests_nearest_article_by_edit_distance(result, ask):
    known_articles = [
        article for (article,) in ask("SELECT article FROM known_articles")
    ]
    expected = []
    for name, record_count in ask(
        "SELECT article, count(*) FROM feed_rows GROUP BY article"
    ):
        if name is not None and name not in known_articles:
            scored = (
                (edit_distance(normalize_name(name), normalize_name(other), 2), other)
                for other in known_articles
            )
            candidates = sorted(pair for pair in scored if pair[0] <= 2)
            distance, suggestion = candidates[0] if candidates else (None, None)
            ties = sum(other == distance for other, _ in candidates)
            expected.append((name, record_count, suggestion, distance, ties))
    assert sorted(table_to_tuples(result)) == sorted(expected)


@parametrize_job("duplicate_article_clusters", ["medium", "awkward", "empty"])
def test_clusters_are_connected_components_of_single_edit_pairs(result, ask):
    rows = ask("SELECT a.articleid, name FROM articleid a WHERE name IS NOT NULL")
    names = {articleid: normalize_name(name) for articleid, name in rows}
    pairs = itertools.combinations_with_replacement(names, 2)
    clusters = find_connected_components(
        (a, b) for a, b in pairs if edit_distance(names[a], names[b], 1) <= 1
    )
    expected = [
        (member, max(cluster), len(cluster))
        for cluster in clusters
        for member in cluster
    ]
    assert sorted(table_to_tuples(result)) == sorted(expected)


@parametrize_job("probe_feed_bytes")
def test_non_ascii_bytes_are_counted_and_decoded_in_six_charsets(result, ask):
    contents = [content for (content,) in ask("SELECT content FROM feed_files")]
    charsets = [
        "ISO-8859-1",
        "ISO-8859-2",
        "windows-1250",
        "windows-1252",
        "IBM852",
        "UTF-8",
    ]
    file_counts = Counter(byte for content in contents for byte in set(content))
    assert sorted_rows(table_to_tuples(result)) == sorted_rows(
        (
            byte,
            charset,
            bytes([byte]).decode(charset, "ignore") or None,
            count,
            file_counts[byte],
        )
        for byte, count in Counter(b"".join(contents)).items()
        for charset in charsets
        if byte > 127
    )
