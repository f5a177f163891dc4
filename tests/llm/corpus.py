"""Helpers for building small DataFrames of synthetic documents."""

import random
import re

from pyspark.sql import functions as F

from starcube.runtime import create_small_df

# Synthetic edge cases: null or empty text, no words, all kinds of whitespace, unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 + 34 = 46 !",
    "nul\x00byte no break wide　space line end",
    "İstanbul ǅ ß 😀 é 日本語のテキスト",
    "w" * 5_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, num_words, syllables="ba ke li mo nu ra se ti vo zu"):
    """Generate ``num_words`` random words of one to four syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(session, rows, schema="doc_id long, text string"):
    """Create a DataFrame coalesced to two partitions."""
    return create_small_df(session, list(rows), schema).coalesce(2)


def add_conflicting_columns(df, *names):
    """Add the named columns, plus others that are likely to cause name collisions."""
    return df.withColumns(
        {name: F.lit("kept") for name in (*names, "_work0", "odd.name", "row")}
    )


def keeps_clutter(row):
    return row["_work0"] == row["odd.name"] == row["row"] == "kept"


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
