"""Spark-native text and integer batch analytics.

Word counts, inverted indexes with per-document term frequencies, maxima and
ranked distinct numbers over text files or any Spark table. Every operator is a
lazy DataFrame transformation built from Spark's own functions, so Catalyst
plans the work and it scales out across a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
