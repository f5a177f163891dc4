"""Statistical models of sales, fitted by Spark aggregations over all rows."""
