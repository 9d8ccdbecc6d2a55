"""lotflow: incremental factory-data pipelines on Apache Spark.

The package holds DataFrame operators (``operators``), column functions
(``functions``), table access and sinks (``sources``), Structured Streaming
jobs (``streaming``) and the end-to-end jobs built from them (``plans``).
Every job reads its input tables from a folder given as an argument.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
