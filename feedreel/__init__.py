"""Spark jobs that land, validate, curate, report on and publish paged, nested catalog feeds.

Subpackages: ``presets`` (feed schemas and constants), ``functions`` (column
builders), ``sources`` (tables, raw bodies, the discovery API), ``operators``
(reshaping, decoding, deduplication, reports), ``sinks`` (views, tables, CSV,
raw zone), ``plans`` (the jobs) and ``streaming`` (restartable stream jobs).
"""

__version__ = "0.1.0"
