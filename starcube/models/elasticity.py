"""Price elasticity of demand: how strongly units sold respond to discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this log-price variance, a group's price is treated as constant.
_MIN_PRICE_VARIANCE = 1e-12


def price_elasticity(
    star: DataFrame, level: str = "class", min_facts: int = 30
) -> DataFrame:
    """Fit an OLS regression of log units on log(price paid / list price) per member of ``level``.

    If the price is constant the coefficients are null; otherwise constant units give a zero slope.
    """
    observations = star.where("salesunit > 0 AND profit > 0 AND price > 0").selectExpr(
        level,
        "salesunit",
        "ln(double(profit) / (salesunit * double(price))) AS x",
        "ln(salesunit) AS y",
    )
    moments = observations.groupBy(level).agg(
        F.expr("count(*) AS observations"),
        F.expr("avg(x) AS mean_x"),
        F.expr("avg(y) AS mean_y"),
        F.expr(
            f"IF(var_pop(x) < {_MIN_PRICE_VARIANCE}, NULL, var_pop(x)) AS variance_x"
        ),
        F.expr("IF(min(salesunit) = max(salesunit), NULL, var_pop(y)) AS variance_y"),
        F.expr("covar_pop(x, y) AS covariance"),
    )
    return moments.where(f"observations >= {min_facts}").selectExpr(
        level,
        "observations",
        "IF(variance_y IS NULL, 0, covariance) / variance_x AS elasticity",
        "mean_y - elasticity * mean_x AS intercept",
        "elasticity * covariance / variance_y AS r_squared",
    )
