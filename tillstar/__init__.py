"""Retail extracts to a clean star schema and its reports, on Spark.

Subpackages: ``functions`` (column rules), ``operators`` (row contracts,
conformance, key audits), ``sources`` (readers and sinks), ``plans``
(star tables, reports, load jobs, the runnable catalogue) and
``streaming`` (validation of file streams).
"""
