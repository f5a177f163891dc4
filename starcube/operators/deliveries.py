"""File-level checks on deliveries: character set validation and duplicate detection.

The input has one row per file, with its ``file_id`` and binary ``content``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.charsets import build_byte_decode_table, is_valid_encoding
from starcube.operators.cleaning import lookup_shop_and_article
from starcube.operators.joins import add_group_aggregates
from starcube.operators.master_data import Catalogue
from starcube.runtime import checkpoint, create_small_df
from starcube.sources.sales_files import (
    FEED_CHARSET,
    ONE_CHARACTER_PER_BYTE,
    cut_into_pieces,
    decode_column,
    record_lines,
    split_fields,
)

# Character sets used by senders, starting with the feed's declared one.
CANDIDATE_CHARSETS = (FEED_CHARSET, "UTF-8", "windows-1250")
AUDITED_CHARSETS = ("US-ASCII", *CANDIDATE_CHARSETS)
PROBED_CHARSETS = (*CANDIDATE_CHARSETS, "ISO-8859-1", "windows-1252", "IBM852")


def audit_feed_encoding(
    files: DataFrame, charsets: Sequence[str] = AUDITED_CHARSETS
) -> DataFrame:
    """Count the decodable non-empty lines per file and character set.

    This can rule out character sets but not identify one, since several accept the same bytes.
    """
    lines = files.selectExpr(
        "file_id", rf"explode(split({ONE_CHARACTER_PER_BYTE}, r'\r?\n')) AS bytes"
    )
    charset_names = list(dict.fromkeys(charsets))
    is_non_empty = F.col("bytes") != ""
    decodable_counts = F.array(
        *(
            F.count_if(is_non_empty & is_valid_encoding(name, "bytes"))
            for name in charset_names
        )
    )
    counts_by_charset = F.map_from_arrays(F.lit(charset_names), decodable_counts)
    return (
        lines.groupBy("file_id")
        .agg(
            F.count_if(is_non_empty).alias("line_count"),
            counts_by_charset.alias("counts"),
        )
        .selectExpr(
            "file_id", "line_count", "explode(counts) AS (charset, decodable_lines)"
        )
        .selectExpr(
            "file_id",
            "charset",
            "line_count",
            "decodable_lines",
            "line_count = decodable_lines AS fully_decodes",
        )
    )


def probe_feed_bytes(
    files: DataFrame, charsets: Sequence[str] = PROBED_CHARSETS
) -> DataFrame:
    """Count each non-ASCII byte value and decode it individually in each character set.

    ``decoded`` is null if the byte is invalid, or only valid within a multi-byte sequence.
    """
    decoded_bytes = [
        (byte, charset, text or None)
        for charset in dict.fromkeys(charsets)
        for byte, text in enumerate(build_byte_decode_table(charset)[128:], start=128)
    ]
    schema = "byte_value int, charset string, decoded string"
    non_ascii_expr = rf"explode(regexp_extract_all({ONE_CHARACTER_PER_BYTE}, r'[\x80-\xFF]', 0)) AS byte"
    byte_counts = (
        cut_into_pieces(files.select("file_id", "content"))
        .selectExpr("file_id", non_ascii_expr)
        .groupBy(F.ascii("byte").alias("byte_value"))
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count(DISTINCT file_id) AS files"),
        )
    )
    return create_small_df(files.sparkSession, decoded_bytes, schema).join(
        byte_counts, "byte_value"
    )


def detect_charsets(files: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Detect each file's character set as the candidate with the most catalogue matches."""
    valid_charsets = F.array(
        *(F.when(is_valid_encoding(name, "bytes"), name) for name in CANDIDATE_CHARSETS)
    )
    files_with_charsets = files.withColumn(
        "bytes", F.expr(ONE_CHARACTER_PER_BYTE)
    ).select("file_id", "content", valid_charsets.alias("charsets"))
    candidates = (
        cut_into_pieces(files_with_charsets)
        .selectExpr(
            "file_id",
            "piece",
            "content",
            "posexplode(charsets) AS (preference, charset)",
        )
        .where("charset IS NOT NULL")
    )
    records = split_fields(
        record_lines(decode_column(candidates, "content", "charset"))
    )
    scores = (
        lookup_shop_and_article(records, catalogue)
        .groupBy("file_id", "preference", "charset")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(shop_is_sound, article_is_sound) AS matches"),
        )
    )
    best_charsets = scores.groupBy("file_id").agg(
        F.expr("max_by(charset, struct(matches, -preference)) AS charset"),
        F.expr("max(records) AS records"),
        F.expr("max(matches) AS matched"),
        F.expr("max(matches) FILTER (WHERE preference = 0) AS matched_as_declared"),
    )
    return (
        files.select("file_id")
        .join(best_charsets, "file_id", "left")
        .fillna(0)
        .fillna(FEED_CHARSET)
    )


def transcode_files(files: DataFrame, charsets: DataFrame) -> DataFrame:
    """Transcode each file's content to UTF-8 from the ``charset`` given for its id."""
    files_with_charset = files.join(charsets.select("file_id", "charset"), "file_id")
    return decode_column(files_with_charset, "content", "charset").selectExpr(
        "file_id", "encode(content, 'UTF-8') AS content"
    )


def find_resent_files(files: DataFrame) -> DataFrame:
    """Flag duplicates by mapping each file to the earliest one with the same content.

    Contents are compared by length and SHA-256 digest, so they are read once and never shuffled.
    """
    fingerprints = checkpoint(
        files.selectExpr(
            "file_id",
            "received_at",
            "bigint(length(content)) AS size_bytes",
            "sha2(content, 256) AS digest",
        )
    )
    return add_group_aggregates(
        fingerprints,
        ["digest", "size_bytes"],
        "min(struct(received_at, file_id)).file_id AS original_file_id",
        "count(*) AS copies",
    ).selectExpr(
        "file_id",
        "original_file_id",
        "file_id != original_file_id AS is_resent",
        "copies",
        "size_bytes",
    )


def find_duplicate_or_misencoded_files(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file that duplicates an earlier one or is non-ASCII UTF-8."""
    is_utf8 = is_valid_encoding("UTF-8", "bytes") & ~is_valid_encoding(
        "US-ASCII", "bytes"
    )
    utf8_files = files.withColumn("bytes", F.expr(ONE_CHARACTER_PER_BYTE)).where(
        is_utf8
    )
    resent_files = find_resent_files(files).where("is_resent")
    return utf8_files.select("file_id").union(resent_files.select("file_id")).distinct()
