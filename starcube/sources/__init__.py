"""Sources and sinks: Parquet tables, CSV feed files, published table sets and databases."""
