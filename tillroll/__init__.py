"""tillroll: market-basket mining on Spark DataFrames.

Given baskets of items and a minimum support, tillroll finds the frequent
items, prunes the baskets to them, compresses the baskets into weighted
bitmap patterns, bounds the size of the largest possibly frequent itemset,
and generates, encodes and counts candidate itemsets up to that bound.

Every step is a DataFrame-to-DataFrame operator built from Spark's own
column expressions, so Catalyst plans it and the work is spread over the
cluster. The layout:

- ``tillroll.sources``    readers with declared schemas, basket builders, text sink
- ``tillroll.functions``  column expressions shared by the operators
- ``tillroll.operators``  the mining operators (support, pruning, encoding, ...)
- ``tillroll.plans``      whole jobs over named tables, each taking ``(spark, root)``
- ``tillroll.streaming``  Structured Streaming jobs
"""

from tillroll.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
