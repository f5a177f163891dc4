"""Impute amounts for sales whose only validation failure is an unparseable amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.calendar import month_number
from starcube.functions.parsing import readable_amount
from starcube.models.effects import MedianEffects
from starcube.operators.cleaning import get_accepted_sales
from starcube.operators.master_data import Catalogue
from starcube.runtime import stage


def impute_missing_profit(
    records: DataFrame, catalogue: Catalogue, bulk_units: int = 20
) -> DataFrame:
    """Predict unparseable amounts (role "imputed") and the latest month's valid ones ("test").

    The amount per unit is the list price times one factor each for shop, order size and article.
    The factors are fitted on accepted sales received before the test month. Orders of
    ``bulk_units`` or more are too rare to fit individually, so they share one factor.
    """
    # Fill unparseable amounts with a placeholder so that otherwise valid records pass validation.
    filled_df = records.withColumn(
        "actual_profit", readable_amount("profit_raw")
    ).withColumn("profit_raw", F.expr("IF(actual_profit IS NULL, '1', profit_raw)"))
    sales_df = stage(
        get_accepted_sales(filled_df, catalogue)
        .withColumn("received_month", month_number("received_at"))
        .selectExpr(
            "row_id",
            "shop",
            "article",
            "received_month",
            "actual_profit",
            f"least(abs(bigint(salesunit)), {bulk_units}) AS tier",
            "salesunit * price AS list_amount",
            "salesunit * double(IF(price > 0, price, 1)) AS base",
        )
    )
    labeled_df = sales_df.where("actual_profit IS NOT NULL")
    test_month = labeled_df.agg(F.max("received_month")).first()[0] or 0
    training_df = labeled_df.where(f"received_month < {test_month}").selectExpr(
        "shop", "tier", "article", "ln(actual_profit / base) AS log_factor"
    )
    model = MedianEffects(
        training_df, ["log_factor"], [["shop"], ["tier"], ["article"]]
    )
    scoring_df = sales_df.where(
        f"actual_profit IS NULL OR received_month = {test_month}"
    )
    return model.predict(scoring_df).selectExpr(
        "row_id",
        "IF(actual_profit IS NULL, 'imputed', 'test') AS role",
        "list_amount",
        "actual_profit",
        "base * exp(usual_log_factor) AS predicted_profit",
    )


def imputation_errors(predictions_df: DataFrame) -> DataFrame:
    """Return the sum of absolute errors for the model and the list amount on the test rows."""
    return predictions_df.selectExpr(
        "count(actual_profit) AS test_rows",
        "sum(abs(predicted_profit - actual_profit)) AS model_absolute_error",
        "sum(abs(list_amount - actual_profit)) AS list_absolute_error",
    )
