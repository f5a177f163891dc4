"""Synthetic data for a four-shop retail chain, small enough to verify every result by hand."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession

from starcube.model import MasterData
from tests.building import make_input_table

MASTER_ROWS = {
    "regionid": [
        (1, "Ost", "Deutschland"),
        (2, "West", "Deutschland"),
        (3, "Donau", "Österreich"),
    ],
    "stadtid": [(1, "Berlin", 1), (2, "Köln", 2), (3, "Wien", 3), (4, "Bonn", 2)],
    "shopid": [
        (1, "Shop Berlin", 1),
        (2, "Shop Köln", 2),
        (3, "Shop Dvořák", 3),
        (4, "Shop Bonn", 4),
    ],
    "productfamilyid": [(1, "Audio", "Elektronik"), (2, "Küche", "Haushalt")],
    "productgroupid": [(1, "Radios", 1), (2, "Kocher", 2)],
    "articleid": [
        (1, "Radio A", 1, Decimal("20.00")),
        (2, "Radio;B", 1, Decimal("35.00")),
        (3, "Kocher C", 2, Decimal("15.00")),
        (4, "Kocher C", 2, Decimal("16.00")),
    ],
}

# Seven of these records pass validation. The other ten are intentionally invalid.
FEED = """\
Datum;Shop;Artikel;Menge;Gewinn
15.01.2017;Shop Berlin;Radio A;2;40,00
15.01.2017;Shop Berlin;Radio A;1;20,00
01.04.2017;Shop Berlin;|Radio;B|;3;105,50
31.03.2018;Shop Berlin;Kocher C;4;64,00
02.02.2018;Shop Nirgends;Radio A;1;10,00
1.7.2018;Shop Köln;Radio A;-1;-20,00
31.12.2018;Shop Dvořák;Kocher C;5;80,25;extra
30.09.2018;Shop Bonn;Radio A;6;120,00
02.02.2018;Shop Berlin;Radio A;0;10,00
02.02.2018;Shop Nirgends;Radio A;1;0,00
02.02.2018;Shop Berlin;Radio A;1;1.234,56
02.02.2018;Shop Berlin;Radio A;1;
02.02.2018;Shop Berlin;Radio A;2.5;10,00
02.02.2018;Shop Berlin;Radio Z;1;10,00
2018-02-02;Shop Berlin;Radio A;1;10,00
31.02.2018;Shop Berlin;Radio A;1;10,00
02.02.2018;Shop Berlin;Radio A;1
"""


def master_data(spark: SparkSession) -> MasterData:
    return MasterData(
        **{
            name: make_input_table(spark, name, MASTER_ROWS[name])
            for name in MASTER_ROWS
        }
    )
