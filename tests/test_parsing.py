"""Tests for parsing amounts, units and dates. The malformed values are synthetic."""

import itertools
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starcube.functions.parsing import readable_amount, readable_day, readable_units
from starcube.functions.text import day_first, folded, without_thousands_points
from starcube.runtime import create_small_df

AMOUNTS = {
    "40,00": Decimal("40"),
    "1.234": Decimal("1.23"),
    "-1,005": Decimal("-1.01"),
    "\t+,5 ": Decimal("0.5"),
    "3,02000E+01": Decimal("30.2"),
    "9999999999999999,994": Decimal("9999999999999999.99"),
    "0" * 60 + "7": Decimal("7"),
    "0,004" + "9" * 60: Decimal("0"),
    "0e400": Decimal("0"),
    "1e-999999999": Decimal("0"),
    "1e-99999999999999": Decimal("0"),
    **dict.fromkeys(
        ["9999999999999999,995", "1e999999999", "1.234,56", "nan", "inf", "1 0"]
    ),
    **dict.fromkeys(
        ["", None, "1\n", "\u00a01", "１", "1f", "1_0", "9" * 100_000 + "x"]
    ),
}
UNITS = {
    " +4\t": 4,
    "-0": 0,
    "-2147483648": -(2**31),
    "0" * 40 + "12": 12,
    **dict.fromkeys(
        ["2147483648", "3.0", "3.", "1e2", "+-1", "2 St", "٣", "1\n", "", None]
    ),
}
DAYS = {
    "1.7.2018": date(2018, 7, 1),
    "29.02.2000": date(2000, 2, 29),
    "1.1.0001": date.min,
    "10.10.1582": date(1582, 10, 10),
    "30.12.2011": date(2011, 12, 30),
    **dict.fromkeys(
        ["29.2.1900", "31.4.2020", "0.1.2020", "1.13.2020", "1.1.0000", "1.1.18"]
    ),
    **dict.fromkeys(["001.1.2020", "1.1.2020 ", "1.1.2020\n", "2020-01-01", "", None]),
}


def _apply(spark, function, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    columns = df.select("text", function("text").alias("value")).toArrow().to_pydict()
    return dict(zip(columns["text"], columns["value"]))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("function", "expected"),
    [(readable_amount, AMOUNTS), (readable_units, UNITS), (readable_day, DAYS)],
)
def test_parsing_is_independent_of_ansi_mode_and_time_zone(
    spark, function, expected, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    # This time zone skipped 30 December 2011.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    assert _apply(session, function, expected) == expected


def test_amount_parsing_matches_python_decimal_for_all_short_strings(spark):
    def parse_with_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+[.,]?\d*|[.,]\d+)(e[+-]?\d+)? *", text):
            return None
        value = Decimal(text.replace(",", "."))
        return (
            value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(value) < 10**16
            else None
        )

    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product("05,.e- ", repeat=n)
    ]
    assert _apply(spark, readable_amount, texts) == {
        text: parse_with_decimal(text) for text in texts
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            folded,
            {"  Große   ŘADA ": "große řada", "a\tB": "a\tb", "  ": "", None: None},
        ),
        (day_first, {"2024-02-09": "09.02.2024", "2024-2-9": "2024-2-9", None: None}),
        (
            without_thousands_points,
            {"1.234,5.6": "1234,5.6", "1.2": "1.2", "1.2,3,4": "1.2,3,4"},
        ),
    ],
)
def test_text_is_normalised(spark, function, expected):
    assert _apply(spark, function, expected) == expected
