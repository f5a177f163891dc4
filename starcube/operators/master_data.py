"""Flatten the normalised master data into lookups keyed by name, and audit its quality."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.model import LOCATION, MAX_NAME_LENGTH, PRODUCT, Dimension, MasterData
from starcube.operators.joins import prepare_skew_join_lookup
from starcube.runtime import run_concurrently, stage

# Each master table's parent column: a foreign key, or a plain name at the top of a hierarchy.
_PARENT_COLUMNS = {
    "regionid": "land",
    "stadtid": "regionid",
    "shopid": "stadtid",
    "productfamilyid": "category",
    "productgroupid": "productfamilyid",
    "articleid": "productgroupid",
}


def dedup_master_by_name(df: DataFrame, name_col: str, order_col: str) -> DataFrame:
    """Deduplicate by non-null name, keeping the row with the highest ``order_col`` value.

    ``candidates`` is the number of rows with that name before deduplication.
    """
    other_cols = ", ".join(f"`{column}`" for column in df.columns if column != name_col)
    return (
        df.where(f"{name_col} IS NOT NULL")
        .groupBy(name_col)
        .agg(
            F.expr(f"max_by(struct({other_cols}), {order_col}) AS winner"),
            F.expr("count(*) AS bearers"),
        )
        .selectExpr(name_col, "winner.*", "bearers AS candidates")
    )


def flatten_locations(
    master: MasterData, region_key_col: str = "regionid"
) -> DataFrame:
    """Build the shop lookup: one row per name whose city and region exist, with its hierarchy.

    ``region_key_col`` is the city column used to join to the region. Passing "stadtid" reproduces
    a bug in legacy loads, which joined each city to the region with the same id.
    """
    cities = master.stadtid.selectExpr(
        "stadtid", "name AS state", f"{region_key_col} AS regionid"
    )
    joined = (
        master.shopid.withColumnRenamed("name", "shop")
        .join(cities, "stadtid")
        .join(master.regionid.withColumnRenamed("name", "region"), "regionid")
        .select("shop", "shopid", "land", "region", "state")
    )
    return dedup_master_by_name(joined, "shop", "shopid")


def flatten_products(master: MasterData) -> DataFrame:
    """Return one row per article name whose group and family exist, with hierarchy and price."""
    joined = (
        master.articleid.withColumnsRenamed({"name": "article", "preis": "price"})
        .join(
            master.productgroupid.withColumnRenamed("name", "class"), "productgroupid"
        )
        .join(
            master.productfamilyid.withColumnRenamed("name", "family"),
            "productfamilyid",
        )
        .select("article", "articleid", "category", "family", "class", "price")
    )
    return dedup_master_by_name(joined, "article", "articleid")


def is_valid_member(dimension: Dimension) -> Column:
    """Check that a shop or article has no null attributes and no names over the length limit."""
    not_null_checks = [f"{column} IS NOT NULL" for column in dimension.attributes]
    length_checks = [
        f"length({level}) <= {MAX_NAME_LENGTH}" for level in dimension.levels
    ]
    return F.expr(" AND ".join(not_null_checks + length_checks))


@dataclass(frozen=True)
class Catalogue:
    """Shop and article lookup tables used to validate and enrich feeds."""

    shops: DataFrame
    articles: DataFrame

    @classmethod
    def of(cls, master: MasterData) -> Catalogue:
        """Build a catalogue by flattening the master data once.

        The lookups are staged so that Spark knows their size before it plans a join: a small one
        is broadcast without shuffling the feed, while a large one uses a shuffle join.
        """
        shops, articles = run_concurrently(
            master.shopid.sparkSession,
            lambda: stage(flatten_locations(master).select(*LOCATION.attributes)),
            lambda: stage(flatten_products(master).select(*PRODUCT.attributes)),
        )
        return cls(shops, articles)

    def sound(self, dimension: Dimension) -> DataFrame:
        """Return the shops or articles that are valid for loading into the warehouse."""
        return {LOCATION: self.shops, PRODUCT: self.articles}[dimension].where(
            is_valid_member(dimension)
        )


def _check_parent_references(master: MasterData, table_name: str) -> DataFrame:
    df = getattr(master, table_name)
    parent_col = _PARENT_COLUMNS[table_name]
    if parent_col in _PARENT_COLUMNS:
        df = df.join(
            getattr(master, parent_col).selectExpr(
                parent_col, f"{parent_col} AS parent"
            ),
            parent_col,
            "left",
        )
        parent_col = "parent"
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"{table_name} AS id",
        "name",
        f"{parent_col} IS NULL AS no_parent",
        (
            "preis IS NULL AS no_price"
            if table_name == "articleid"
            else "false AS no_price"
        ),
    )


def audit_master_data(master: MasterData) -> DataFrame:
    """Report issues that would drop, misassign or block sales, one per master row and finding."""
    checked_rows = reduce(
        DataFrame.union,
        (_check_parent_references(master, table) for table in _PARENT_COLUMNS),
    )
    names = reduce(
        DataFrame.union,
        (
            getattr(master, t).selectExpr(f"'{t}' AS table_name", "name")
            for t in _PARENT_COLUMNS
        ),
    )
    duplicate_names = prepare_skew_join_lookup(
        names.groupBy("table_name", "name").count().where("count > 1")
    )
    findings_expr = f"""array_compact(array(
        IF(name IS NULL, 'null_name', NULL),
        IF(length(name) > {MAX_NAME_LENGTH}, 'long_name', NULL),
        IF(count > 1, 'repeated_name', NULL),
        IF(no_parent, 'no_parent', NULL),
        IF(no_price, 'no_price', NULL)))"""
    return checked_rows.join(
        duplicate_names, ["table_name", "name"], "left"
    ).selectExpr("table_name", "id", f"explode({findings_expr}) AS finding", "name")


def compute_city_join_impact(master: MasterData, records: DataFrame) -> DataFrame:
    """Compare each shop's correct region with the one assigned by legacy loads.

    Legacy loads used the city's own id as the join key to the region table.
    ``feed_records`` counts each shop's feed records to show the impact.
    """
    correct_regions = master.regionid.selectExpr(
        "regionid", "regionid AS proper_regionid"
    )
    legacy_regions = master.regionid.selectExpr(
        "regionid AS stadtid", "regionid AS legacy_regionid"
    )
    cities = master.stadtid.join(correct_regions, "regionid", "left").join(
        legacy_regions, "stadtid", "left"
    )
    status_expr = """CASE WHEN proper_regionid = legacy_regionid THEN 'same'
                     WHEN proper_regionid != legacy_regionid THEN 'misplaced'
                     WHEN proper_regionid IS NOT NULL THEN 'lost'
                     WHEN legacy_regionid IS NOT NULL THEN 'gained'
                     ELSE 'unplaced' END"""
    return (
        master.shopid.withColumnRenamed("name", "shop")
        .join(cities, "stadtid", "left")
        .join(prepare_skew_join_lookup(records.groupBy("shop").count()), "shop", "left")
        .selectExpr(
            "shopid",
            "shop",
            "proper_regionid",
            "legacy_regionid",
            f"{status_expr} AS status",
            "coalesce(count, 0) AS feed_records",
        )
    )
