"""A journal of loads, so that a job stopped between two writes can simply run again.

A load notes its clock before it writes anything, and its end after everything is
written. Its rows carry the clock. The next run of the same job finds a load that
was begun and not finished, takes over its clock, and appends only what is missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaign_signals.functions.dates import ts_lit
from campaign_signals.sinks import tables
from campaign_signals.sinks.tables import TableSpec

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("clock", T.TimestampType()),
        T.StructField("finished", T.BooleanType()),
    ]
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def load_journal(path: str) -> TableSpec:
    """Two rows per load: one when it begins, one when everything is written."""
    return TableSpec(path, JOURNAL_SCHEMA)


def beside(table: TableSpec) -> TableSpec:
    """The journal kept next to the table that its loads write to."""
    return load_journal(f"{table.path.rstrip('/')}_loads")


@dataclass(frozen=True)
class Load:
    """A load in progress."""

    spark: SparkSession
    journal: TableSpec
    job: str
    clock: dt.datetime
    resumed: bool

    def append(self, rows: DataFrame, table: TableSpec, clock_column: str) -> None:
        """Append rows that carry the load's clock, without those an earlier attempt has stored."""
        if self.resumed:
            stored = tables.read_or_empty(self.spark, table).where(F.col(clock_column) == ts_lit(self.clock))
            rows = tables.materialize(tables.conform(rows, table.schema).exceptAll(stored))
        tables.append(rows, table)

    def finish(self) -> None:
        self._note(finished=True)

    def _note(self, finished: bool) -> None:
        row = self.spark.range(1).select(
            F.lit(self.job).alias("job"), ts_lit(self.clock).alias("clock"), F.lit(finished).alias("finished")
        )
        tables.append(row, self.journal)


def begin(spark: SparkSession, journal: TableSpec, job: str, clock: dt.datetime) -> Load:
    """Begin a load at ``clock``, or take up the job's latest one that never finished."""
    loads = tables.read_or_empty(spark, journal).where(F.col("job") == job).groupBy("clock").agg(F.max("finished").alias("finished"))
    unfinished = loads.where("NOT finished").agg(F.max(F.unix_micros("clock"))).first()[0]
    if unfinished is not None:
        return Load(spark, journal, job, EPOCH + dt.timedelta(microseconds=unfinished), resumed=True)
    load = Load(spark, journal, job, clock, resumed=False)
    load._note(finished=False)
    return load
