"""Message routing by source path.

A route ``(name, source_pattern, destination)`` matches a message when the
pattern ends in ``*`` and the source starts with the text before it, or when
it equals the source exactly. Matching is case-sensitive and NULL matches
nothing. A message reaches each matching destination once, however many of
its routes match.

Sources are few, messages many: each distinct source is matched once, by
joining it and all its beginnings with the patterns on equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantline.session import work_dir
from plantline.sources import sinks

def _beginnings(text: Column) -> Column:
    """The patterns ending in * that match ``text``."""
    return F.transform(F.sequence(F.lit(0), F.length(text)), lambda n: F.concat(text.substr(F.lit(1), n), F.lit("*")))


def _matching_patterns(source: Column) -> Column:
    """All patterns that match ``source``."""
    # A pattern ending in * is never an exact one, so a source that ends in * only matches by its beginnings.
    exact = F.when(source.endswith("*"), F.array().cast("array<string>")).otherwise(F.array(source))
    return F.concat(exact, _beginnings(source))


def source_destinations(sources: DataFrame, routes: DataFrame, source_col: str = "source") -> DataFrame:
    """Distinct (source, destination) pairs of the routes that match."""
    source = F.col(source_col)
    patterns = sources.select(source_col).where(source.isNotNull()).distinct().select(
        source_col, F.explode(_matching_patterns(source)).alias("source_pattern")
    )
    targets = routes.where(F.col("destination").isNotNull()).select("source_pattern", "destination")
    return patterns.join(targets, "source_pattern").select(source_col, "destination").distinct()


def route_by_source(messages: DataFrame, routes: DataFrame, source_col: str = "source") -> DataFrame:
    """One row per message and distinct matching destination; unmatched messages are dropped.

    The pairs are stored first: Spark then knows how few they are and leaves the messages
    where they are, instead of bringing all messages of a source into one task.
    """
    found = source_destinations(messages, routes, source_col)
    path = f"{work_dir(messages.sparkSession, 'source-destinations')}/pairs"
    sinks.write(found, path)
    pairs = sinks.read_target(messages.sparkSession, path, found.schema)
    return messages.join(pairs, source_col).select(*messages.columns, "destination")


def widest_routes(routes: DataFrame) -> DataFrame:
    """Distinct (source_pattern, destination) without those that a wider pattern of the same destination covers.

    Patterns that match one source are beginnings of each other, so at most
    one of the routes left leads a message to a given destination.
    """
    pattern = F.col("source_pattern")
    known = routes.select("source_pattern", "destination").dropna().distinct()
    wider = F.array_remove(_beginnings(F.regexp_replace(pattern, r"\*$", "")), pattern)
    covered = (
        known.select("destination", pattern.alias("covered"), F.explode(wider).alias("source_pattern"))
        .join(known, ["source_pattern", "destination"], "left_semi")
        .select("destination", F.col("covered").alias("source_pattern"))
    )
    return known.join(covered, ["source_pattern", "destination"], "left_anti")


def route_stream_by_source(messages: DataFrame, routes: DataFrame, source_col: str = "source") -> DataFrame:
    """As ``route_by_source``, but without state, so that it also works on streams."""
    matched = messages.withColumn("source_pattern", F.explode(_matching_patterns(F.col(source_col))))
    return matched.join(widest_routes(routes), "source_pattern").select(*messages.columns, "destination")
