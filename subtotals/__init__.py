"""Subtotal reporting on Spark.

Reads an invoice feed and a counterparty -> tier lookup, joins them, and builds a
detail report (maximum rating and per-status value sums per legal entity,
counterparty and tier) plus a labelled totals report over configurable grouping
sets. Every step is a DataFrame -> DataFrame function made of built-in Spark
expressions, so Catalyst plans it and the same code runs on a laptop or a cluster.

Modules:

- ``functions``: column expressions (status measures, labels, CSV text, dates).
- ``sources``: table readers, CSV body parsing, report file writers.
- ``operators``: joins, aggregates, grouping sets, deduplication, profiling.
- ``plans``: end-to-end jobs that read a folder of tables and return a DataFrame.
- ``streaming``: Structured Streaming versions of the reports and upserts.
"""

__all__ = ["config", "schema"]
