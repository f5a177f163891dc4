"""Tests for ingesting, reading and transcoding feed files. The file contents are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from starcube.operators.deliveries import (
    audit_feed_encoding,
    detect_charsets,
    probe_feed_bytes,
    transcode_files,
)
from starcube.runtime import create_small_df
from tests import small_chain
from tests.comparing import collect_sorted_rows


def _files(spark, contents):
    return create_small_df(
        spark, list(enumerate(contents)), "file_id bigint, content binary"
    )


def test_encoding_audit_supports_arbitrary_charsets(spark):
    files_df = _files(spark, [b"plain\r\n\n\xc3\xa4\n\x81\n\x8d\xa0", b""])
    charsets = [
        "US-ASCII",
        "UTF-8",
        "ISO-8859-2",
        "windows-1250",
        "windows-1252",
        "Shift_JIS",
    ]
    audit_df = audit_feed_encoding(files_df, charsets)
    assert collect_sorted_rows(audit_df) == sorted(
        [
            (0, name, 4, valid_lines, valid_lines == 4)
            for name, valid_lines in zip(charsets, [1, 2, 4, 3, 2, 3])
        ]
        + [(1, name, 0, 0, True) for name in charsets]
    )


def test_byte_probe_decodes_non_ascii_bytes_per_charset(spark):
    files_df = _files(spark, [b"K\xd6LN \xd6\n\x81", b"\xd6", b"plain", b""])
    assert collect_sorted_rows(
        probe_feed_bytes(files_df, ["IBM852", "UTF-8", "windows-1250"])
    ) == [
        (0x81, "IBM852", "ü", 1, 1),
        (0x81, "UTF-8", None, 1, 1),
        (0x81, "windows-1250", None, 1, 1),
        (0xD6, "IBM852", "Í", 3, 2),
        (0xD6, "UTF-8", None, 3, 2),
        (0xD6, "windows-1250", "Ö", 3, 2),
    ]


def test_all_candidate_charsets_transcode_to_identical_utf8(spark, chain_catalogue):
    text = small_chain.FEED.replace("Shop Bonn", "Shop Šumava")
    renamed_shop = F.replace("shop", F.lit("Bonn"), F.lit("Šumava"))
    catalogue = type(chain_catalogue)(
        chain_catalogue.shops.withColumn("shop", renamed_shop), chain_catalogue.articles
    )
    charsets = ["ISO-8859-2", "UTF-8", "windows-1250"]
    files_df = _files(spark, [text.encode(charset) for charset in charsets])
    detected_df = detect_charsets(files_df, catalogue)
    assert collect_sorted_rows(detected_df.select("file_id", "charset")) == list(
        enumerate(charsets)
    )
    transcoded_rows = transcode_files(files_df, detected_df).collect()
    assert {bytes(row.content) for row in transcoded_rows} == {text.encode()}
