"""DataFrame-to-DataFrame transformations. Monetary values are kept as exact decimals."""
