"""keyflow: keyed record logs and the tables derived from them, on Spark.

Operators are plain functions from DataFrame to DataFrame (usable with
``df.transform``); pipelines in :mod:`keyflow.plans` compose them into the
word, preference, balance and enrichment jobs, and :mod:`keyflow.streaming`
runs the same logic as restart-safe Structured Streaming queries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
