"""plantline: Spark jobs for industrial edge telemetry.

Ingest nested JSON device messages (batch or stream), route and flatten them
into typed tables, align one-tag-per-message readings into wide feature rows,
fit and evaluate robust-scaled linear models, keep them in a per-device model
registry and score tables and streams with them.

Layout:
  functions/   Column-level helpers (JSON, time, text keys, labels, scoring).
  sources/     Readers and writers: tables, broker messages, documents, sinks.
  operators/   DataFrame -> DataFrame building blocks (alignment, pivots,
               dense numbering, quantiles, regression, registry).
  plans/       Named jobs over a folder of tables, each (spark, root) -> DataFrame.
  streaming/   Structured Streaming jobs built from the same operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
