"""tillflow: point-of-sale and card-payment analytics on Spark.

Register uploads and card-terminal events arrive as loosely typed JSON logs.
tillflow turns them into clean order, line, payment and transaction tables and
computes the reports, rollups, exports and repair jobs built on them. Every
operator is a DataFrame-to-DataFrame function; readers and writers sit at the
edges (``tillflow.sources``) and whole jobs live in ``tillflow.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
