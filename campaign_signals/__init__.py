"""Campaign signals: weather-driven campaign risk and a marketing digest on Spark.

Subpackages:

- ``functions``: Column expressions (rounding, dates, risk scoring, JSON, names).
- ``sources``: table readers, forecast requests, the fetch job, payload parsing.
- ``operators``: DataFrame-to-DataFrame steps (checks, flattening, versions,
  reports, digest figures).
- ``sinks``: append-only table writers.
- ``plans``: named queries over a folder of tables, with reference SQL.
- ``streaming``: Structured Streaming forms of the ingest and the running figures.
"""

__version__ = "0.1.0"
