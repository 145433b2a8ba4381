"""Retail sales reporting on Apache Spark.

The package turns raw point-of-sale extracts, a returns extract and the
customer, product, store, region and calendar files into one wide sales fact,
and answers reporting questions over it: headline figures, trends, rankings,
breakdowns by customer and store attributes, calendar matrices, returns,
audits of the raw inputs, incremental loads and streaming totals.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst can prune columns, push filters into the Parquet
scan and choose the join strategy.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
