"""Additive effects fitted with medians, so the fit is robust to the outliers being detected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.runtime import stage

_MEDIAN_ACCURACY = 1000

# Shrinkage strength: an effect estimated from only this many rows is halved.
_PRIOR_ROWS = 2


class MedianEffects:
    """Models values as a global median plus one effect per factor (one sweep of median polish).

    A factor is a list of columns, such as ``["shop"]`` or ``["class", "week"]``. Each is fitted to
    the residuals of the previous factors in one aggregation, using mergeable sketches.
    ``fitted`` equals ``predict`` on the training data, but avoids repeating all the joins.
    """

    def __init__(
        self, df: DataFrame, value_cols: Sequence[str], factors: Sequence[Sequence[str]]
    ) -> None:
        self._values = list(value_cols)
        medians = df.selectExpr(
            *(f"coalesce({self._median(column)}, 0D)" for column in value_cols)
        )
        self._levels = dict(zip(value_cols, medians.first()))
        self._effects: list[tuple[list[str], DataFrame]] = []
        self.fitted = self._with_levels(df)
        for factor in factors:
            if len(self._effects) > 1:
                # Materialise so that later passes do not repeat the earlier joins and shuffles.
                self.fitted = stage(self.fitted)
            effects = stage(
                self.fitted.groupBy(*factor).agg(*map(self._effect, value_cols))
            )
            self._effects.append((list(factor), effects))
            self.fitted = self._shifted(self.fitted, list(factor), effects)

    @staticmethod
    def _median(expression: str) -> str:
        return f"percentile_approx({expression}, 0.5, {_MEDIAN_ACCURACY})"

    def _effect(self, column: str) -> Column:
        weight = (
            f"pow(count({column}), 2) / (pow(count({column}), 2) + {_PRIOR_ROWS**2})"
        )
        return F.expr(
            f"{self._median(f'{column} - usual_{column}')} * {weight} AS effect_{column}"
        )

    def _with_levels(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"usual_{c}": F.lit(median) for c, median in self._levels.items()}
        )

    def _shifted(
        self, df: DataFrame, factor: list[str], effects: DataFrame
    ) -> DataFrame:
        adjusted_cols = {
            f"usual_{column}": F.expr(f"usual_{column} + coalesce(effect_{column}, 0)")
            for column in self._values
        }
        df = df.join(effects, factor, "left").withColumns(adjusted_cols)
        return df.drop(*(f"effect_{column}" for column in self._values))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``usual_<column>`` prediction per value column. Unseen members have zero effect."""
        df = self._with_levels(df)
        for factor, effects in self._effects:
            df = self._shifted(df, factor, effects)
        return df
