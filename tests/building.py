"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starcube.runtime import create_small_df
from starcube.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

_STAR_SCHEMA = (
    "land string, region string, state string, shop string, category string, family string, "
    "class string, article string, price decimal(18,2), day date, salesunit int, "
    "profit decimal(18,2)"
)
_DEFAULT_FACT = {
    "land": "L",
    "region": "R",
    "state": "S",
    "shop": "shop",
    "category": "C",
    "family": "F",
    "class": "K",
    "article": "article",
    "price": 1,
    "day": date(2023, 1, 1),
    "salesunit": 1,
    "profit": 1,
}
_DEFAULT_RECORD = {
    "batch_id": 1,
    "line_no": 1,
    "received_at": datetime(2024, 1, 1),
    "field_count": 5,
    "date_raw": "1.1.2024",
    "shop": "Shop Berlin",
    "article": "Radio A",
    "units_raw": "1",
    "profit_raw": "20,00",
}


def parametrize_job(job: str, datasets: Sequence[str] = ("small", "awkward", "empty")):
    """Run a test once per dataset, with the job's output in the ``result`` fixture."""
    return pytest.mark.parametrize(
        ("job", "dataset"), [(job, dataset) for dataset in datasets]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        fields = (column.split() for column in schema_ddl.split(", "))
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in fields
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_input_table(
    spark: SparkSession, name: str, rows: Sequence[tuple]
) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS[name])


def make_star(spark: SparkSession, facts: Sequence[Mapping]) -> DataFrame:
    """Build a denormalized fact DataFrame, using defaults for unspecified columns."""
    rows = []
    for fact in (_DEFAULT_FACT | dict(fact) for fact in facts):
        amounts = {
            column: round(Decimal(str(fact[column])), 2)
            for column in ("price", "profit")
        }
        rows.append(tuple((fact | amounts).values()))
    return create_small_df(spark, rows, _STAR_SCHEMA).selectExpr(
        "*", "year(day) AS year", "quarter(day) AS quarter", "month(day) AS month"
    )


def make_feed_record(row_id: int, **overrides) -> tuple:
    """Build a feed row whose defaults are valid against the ``small_chain`` master data."""
    return (row_id, *(_DEFAULT_RECORD | overrides).values())
