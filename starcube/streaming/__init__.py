"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output folder, and returns a writer that can be
started with any trigger. After each micro-batch, its tables are published in a single commit.

Data can arrive months late and must not be dropped, so no watermarks are used. Bounded aggregates
are kept in Spark's state store. Unbounded state is kept in the published tables, where each
micro-batch rewrites only the affected folders.
"""
