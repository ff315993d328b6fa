"""Checks on the configured locations.

Every weather table joins on the exact location name, so two configured names
that differ only in case or spacing silently split one place's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.functions.names import fold_name, is_untidy


def location_name_conflicts(locations: DataFrame) -> DataFrame:
    """Rows whose folded name repeats, or whose name carries stray white space."""
    folded = locations.select(
        "location_id",
        "name",
        fold_name(F.col("name")).alias("folded_name"),
        is_untidy(F.col("name")).alias("untidy"),
    )
    counted = folded.withColumn(
        "duplicates",
        F.count(F.lit(1)).over(Window.partitionBy("folded_name")).cast(T.LongType()),
    )
    return counted.where((F.col("duplicates") > 1) | F.col("untidy")).select(
        "location_id", "name", "folded_name", "duplicates", "untidy"
    )
