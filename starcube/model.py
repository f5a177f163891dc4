"""The dimensional model: three hierarchies, drill positions and table containers."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

MAX_NAME_LENGTH = 255


@dataclass(frozen=True)
class Dimension:
    """A dimension of the star schema.

    ``levels`` are ordered from coarsest to finest. ``attributes`` are all columns of the dimension
    table except its surrogate ``key``.
    """

    name: str
    table: str
    key: str
    levels: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def leaf(self) -> str:
        """The finest level, which feeds use as a member's natural key."""
        return self.levels[-1]

    def depth(self, level: str) -> int:
        """Return a level's depth in the hierarchy, where 1 is the coarsest."""
        if level not in self.levels:
            raise ValueError(
                f"unknown {self.name} level {level!r}; choose from {self.levels}"
            )
        return self.levels.index(level) + 1


# "state" holds a city and "class" a product group; these are the warehouse's column names.
LOCATION = Dimension(
    name="location",
    table="locationdim",
    key="locationid",
    levels=("land", "region", "state", "shop"),
    attributes=("land", "region", "state", "shop"),
)
PRODUCT = Dimension(
    name="product",
    table="productdim",
    key="productid",
    levels=("category", "family", "class", "article"),
    attributes=("category", "family", "class", "price", "article"),
)
TIME = Dimension(
    name="time",
    table="timedim",
    key="timeid",
    levels=("year", "quarter", "month", "day"),
    attributes=("day", "month", "year", "quarter"),
)
DIMENSIONS = (LOCATION, PRODUCT, TIME)

FACT_TABLE = "salesfact"
FACT_KEY = (PRODUCT.key, LOCATION.key, TIME.key)
MEASURES = ("salesunit", "profit")
WAREHOUSE_TABLES = (PRODUCT.table, LOCATION.table, TIME.table, FACT_TABLE)

# Columns of a denormalised sale: its shop, article and day attributes, plus the measures.
SALE_COLUMNS = (
    *LOCATION.attributes,
    *("category", "family", "class", "article", "price"),
    *("day", "month", "quarter", "year"),
    *MEASURES,
)

# The text fields of a feed record, in file order.
FEED_FIELDS = ("date_raw", "shop", "article", "units_raw", "profit_raw")


class Move(NamedTuple):
    """A navigation step in the named hierarchy: "down" (drill down) or "up" (roll up)."""

    hierarchy: str
    direction: str


@dataclass(frozen=True)
class Position:
    """An aggregation grain: one level per hierarchy. Defaults to the coarsest of the 64."""

    location: str = "land"
    product: str = "category"
    time: str = "year"

    def __post_init__(self) -> None:
        for dimension, level in zip(DIMENSIONS, self.levels):
            dimension.depth(level)

    @classmethod
    def every(cls) -> list[Position]:
        """Return all positions, ordered coarse to fine by location, then product, then time."""
        return [
            cls(*levels)
            for levels in itertools.product(*(d.levels for d in DIMENSIONS))
        ]

    @property
    def levels(self) -> tuple[str, str, str]:
        return (self.location, self.product, self.time)

    @property
    def depths(self) -> tuple[int, ...]:
        return tuple(d.depth(level) for d, level in zip(DIMENSIONS, self.levels))

    @property
    def path_levels(self) -> tuple[str, ...]:
        """The three levels and all their ancestor levels."""
        return tuple(
            level
            for d, depth in zip(DIMENSIONS, self.depths)
            for level in d.levels[:depth]
        )

    def can_answer(self, other: Position) -> bool:
        """Return whether totals by this position's path levels can be rolled up to ``other``."""
        return all(
            depth >= other_depth
            for depth, other_depth in zip(self.depths, other.depths)
        )

    def after(self, move: Move) -> Position:
        """Return the position after a move. Moving past either end of a hierarchy is a no-op."""
        dimensions = {d.name: d for d in DIMENSIONS}
        offsets = {"down": 1, "up": -1}
        hierarchy, direction = move
        if hierarchy not in dimensions or direction not in offsets:
            raise ValueError(
                f"unknown move {tuple(move)}; take one of {tuple(dimensions)} {tuple(offsets)}"
            )
        levels = dimensions[hierarchy].levels
        index = levels.index(getattr(self, hierarchy)) + offsets[direction]
        return (
            replace(self, **{hierarchy: levels[index]})
            if 0 <= index < len(levels)
            else self
        )

    def trail(self, moves: Iterable[Move]) -> list[Position]:
        """Apply the moves in order and return the position after each one."""
        return list(itertools.accumulate(moves, Position.after, initial=self))[1:]


START = Position()
LEAF = Position(LOCATION.leaf, PRODUCT.leaf, TIME.leaf)


@dataclass(frozen=True)
class MasterData:
    """The normalised master tables, each named after its key.

    Shops (``shopid``) belong to cities (``stadtid``), which belong to regions (``regionid``).
    Articles (``articleid``) belong to groups (``productgroupid``), which belong to families
    (``productfamilyid``).
    """

    regionid: DataFrame
    stadtid: DataFrame
    shopid: DataFrame
    productfamilyid: DataFrame
    productgroupid: DataFrame
    articleid: DataFrame


MASTER_TABLES = tuple(MasterData.__annotations__)


@dataclass(frozen=True)
class Warehouse:
    """The star schema: three dimensions and the fact table."""

    productdim: DataFrame
    locationdim: DataFrame
    timedim: DataFrame
    salesfact: DataFrame

    def members(self, dimension: Dimension) -> DataFrame:
        """Return the table for the given dimension."""
        return getattr(self, dimension.table)

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables keyed by name, dimensions first."""
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}
