"""A small edge-case dataset with ties, nulls, duplicates, extreme values and unusual names.

All of the data is synthetic, and much of it is deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# U+FF21 sorts before U+1F600 by code point, but after it in UTF-16.
_EDGE_CASE_NAMES = [
    "",
    " ",
    "Ａ",
    "😀",
    "null",
    'O\'Neil \\ "x"',
    "a;b|c",
    "%_*{}",
    "Řő",
    "😀" * 255,
]
_OVERLONG_NAME = "x" * 256

SHOPS = [
    "Eck",
    "Eck ",
    "eck",
    "Hof  Süd",
    "Łan",
    "Mühle",
    _OVERLONG_NAME,
    *_EDGE_CASE_NAMES,
]
ARTICLES = [
    "Lampe",
    "Lampe ",
    "LAMPE",
    "Lampen",
    "Rampen",
    "Rampe",
    "Zelt",
    "Zelt  groß",
    "ab",
]
ARTICLES += [_OVERLONG_NAME, _OVERLONG_NAME + "y", *_EDGE_CASE_NAMES]

_DATES = [
    "1.1.0001",
    "31.12.9999",
    "1.1.0000",
    "29.2.1900",
    "29.02.2000",
    "1.1.24",
    " 1.1.2024",
]
_DATES += [
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "1.1.2024\n",
    "١.١.٢٠٢٤",
    "4.10.1582",
]
_DATES += ["", None]
_UNITS = ["2147483647", "-2147483648", "2147483648", "+3", "\t2 ", "-0"]
_UNITS += ["2.0", "٣", "1\n", "", None]
_AMOUNTS = [
    "9999999999999999,99",
    "-9e15",
    "1e16",
    "0,005",
    "-0,005",
    "0,0049",
    ",5",
    "5.",
    "1E+2",
]
_AMOUNTS += [
    "1.234,56",
    "1.2.3,4",
    "1,2,3",
    "nan",
    "1e",
    ".",
    " -7,5\t",
    "1d",
    "0x10",
    "",
    None,
]


def _generate_master_data(rng: random.Random) -> dict[str, list[tuple]]:
    prices = [Decimal(price) for price in ("2.50", "10", "10", "99.99", "0", "-1")]
    shops = [(i, name, rng.choice([1, 2, 3, 9])) for i, name in enumerate(SHOPS)]
    articles = [
        (i, name, rng.choice([1, 2, 3]), rng.choice(prices))
        for i, name in enumerate(ARTICLES)
    ]
    return {
        "regionid": [
            (1, "Nord", "A"),
            (2, "Nord", "😀" * 255),
            (3, "Nord ", ""),
            (4, None, "A"),
            (5, "Süd", None),
        ],
        "stadtid": [
            (1, "Au", 1),
            (2, "Au", 3),
            (3, "", 2),
            (4, _OVERLONG_NAME, 1),
            (5, None, 77),
            (9, "Ö", 1),
        ],
        "shopid": [
            *shops,
            (-1, None, 1),
            (50, "Eck", 2),
            (51, "Eck", 5),
            (52, "Łan", 4),
        ],
        "productfamilyid": [(1, "Licht", "Haus"), (2, "Licht", "😀"), (3, None, None)],
        "productgroupid": [
            (1, "G", 1),
            (2, "G ", 2),
            (3, "", 1),
            (4, "H", 3),
            (5, "H", None),
        ],
        "articleid": [
            *articles,
            (-5, None, 1, None),
            (60, "Zelt", 2, None),
            (61, "Rampe", 5, prices[0]),
            (62, "Waise", 88, prices[1]),
            (63, "123", 4, prices[1]),
        ],
    }


def _generate_warehouse(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_names(count: int) -> list[str]:
        return [
            rng.choice(["A", "A ", "", "😀", "Ａ"][: level + 2])
            for level in range(count)
        ]

    days = [date(2020, 12, 20) + timedelta(offset) for offset in range(0, 1120, 7)]
    days += [days[-1] + timedelta(offset) for offset in (1, 15, 30)] + days[:5]
    calendar = [(i, d, d.month, d.year, (d.month + 2) // 3) for i, d in enumerate(days)]
    # Two rows whose calendar fields are inconsistent with their date.
    calendar += [(500, days[9], 13, 2022, 0), (501, days[60], 1, 2018, 5)]
    locations = [
        (i - 3, *generate_names(3), shop)
        for i, shop in enumerate(SHOPS[2:] + SHOPS[:4] * 3)
    ]
    products = [
        (i * 7, *generate_names(3), Decimal(rng.choice([0, 5, 5, 20])), article)
        for i, article in enumerate(ARTICLES[1:] + ARTICLES[1:4] * 4)
    ]
    facts = [
        (
            rng.choice(products[:-2])[0],
            rng.choice([locations[0], locations[1], rng.choice(locations)])[0],
            rng.choice(calendar)[0],
            rng.choice([-1, 0, 1, 1, 1, 2, 2, 3, 40]),
            Decimal(rng.choice(["-5", "0", "5", "5", "10", "0.01"])),
        )
        for _ in range(1200)
    ]
    extremes = [(0, -3, 1, 2**31 - 1, Decimal("99999999.99"))] * 2
    extremes.append((7, -2, 2, -(2**31), Decimal(1)))
    # Foreign keys just past each dimension's max ID, which a naive load would give to new members.
    orphans = [
        (products[-1][0] + 1, 0, 0, 1, Decimal(1)),
        (0, locations[-1][0] + 1, 502, 1, Decimal(2)),
        (0, 0, 502, 1, Decimal(3)),
    ]
    return {
        "locationdim": locations,
        "productdim": products,
        "timedim": calendar,
        "salesfact": facts + facts[:40] + facts[:1] * 400 + extremes + orphans,
    }


def _generate_feed_fields(rng: random.Random) -> list[str | None]:
    def sample_field(default: str, edge_cases: list) -> str | None:
        return default if rng.random() < 0.85 else rng.choice(edge_cases)

    day = date(2023, 11, 5) + timedelta(7 * rng.randrange(14))
    units = rng.choice([-2, -1, 1, 1, 2])
    return [
        sample_field(f"{day.day}.{day.month:02}.{day.year}", _DATES),
        sample_field(rng.choice(SHOPS[:4]), [*SHOPS, None, " HOF SÜD", "ECK", "fremd"]),
        sample_field(
            rng.choice(ARTICLES[:4]),
            [*ARTICLES, None, "zelt GROSS", "Waise", "Lmpn", "a"],
        ),
        sample_field(str(units), _UNITS),
        sample_field(f"{units * 5},00", _AMOUNTS),
    ]


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    # Timestamps are whole days apart, plus or minus a microsecond, to test gap boundaries.
    rows = [
        (
            rng.choice([-1, 1, 2, 3, 2**40]),
            rng.randrange(-1, 150),
            datetime(2023, 12, 1)
            + timedelta(rng.randrange(200), microseconds=rng.randrange(2)),
            rng.choice([4, 5, 5, 5, 5, 5, 5, 5, 6]),
            *_generate_feed_fields(rng),
        )
        for _ in range(900)
    ]
    return [(row_id - 5, *row) for row_id, row in enumerate(rows + rows[:100])]


def _generate_feed_files(rng: random.Random) -> list[tuple]:
    def generate_line() -> str:
        fields = [
            (field or "").replace("\n", "") for field in _generate_feed_fields(rng)
        ]
        quoted = [
            f"|{f.replace('|', '||')}|" if {";", "|"} & set(f) else f for f in fields
        ]
        return ";".join(
            (quoted + ["", "more"])[: rng.choice([1, 4, 5, 5, 5, 5, 5, 6, 7])]
        )

    def generate_csv(newline: str) -> str:
        return newline.join(
            ["Tag;Filiale;Ware;Stück;Betrag", *(generate_line() for _ in range(80))]
        )

    sale = "5.11.2023;Eck;Lampe;1;5"
    contents = [
        generate_csv("\n").encode("iso-8859-2", "replace"),
        generate_csv("\r\n").encode("iso-8859-2", "replace"),
        generate_csv("\n").encode("utf-8-sig"),
        generate_csv("\n\n").encode("windows-1250", "replace"),
        b"",
        b"",
        b"\n",
        b"only a header",
        f"\n{sale}\n  \n\t\n;;;;\n;;;\n#{sale}\n{sale}\r{sale}\n{sale}\r\r\n{sale}\r".encode(),
        b'h\n\x81;\x85;\x00; x ;"5\n\x00;a|b;||;||||;\\\n\xed\xa0\x80;\xc0\xaf;\x1a;\xff;\xad\n',
    ]
    return [
        (file_id - 2, "same name.csv", datetime(2024, 1, 3 - file_id // 5), content)
        for file_id, content in enumerate(contents + contents[:1])
    ]


def _generate_legacy_facts(facts: list[tuple]) -> list[tuple]:
    """Simulate a faulty load with missing, duplicate and orphaned facts and shifted measures."""
    shifted = [
        (*fact[:3], *previous[3:]) for previous, fact in zip(facts[9:], facts[10:30])
    ]
    legacy = [*facts[30:], *facts[30:35], *shifted, (-7, -7, -7, *facts[0][3:])]
    return [(fact_id, *fact) for fact_id, fact in enumerate(legacy)]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    feeds = {
        "feed_rows": _generate_feed_rows(rng),
        "feed_files": _generate_feed_files(rng),
    }
    base_tables = _generate_master_data(rng) | _generate_warehouse(rng)
    return (
        base_tables
        | feeds
        | {"legacyfact": _generate_legacy_facts(base_tables["salesfact"])}
    )
