"""The lasting table of log entries, as a managed table of the catalog.

Each load adds partitions ``(first_load, last_load, log_date)``. Compaction
writes all loads of a date into one partition, sorted by event time, and then
drops the small ones; the catalog deletes their files, as it does for dates
past their retention. A partition appears in the catalog once its files are
complete, and hides those whose loads it holds. A reader thus finds every entry
once, wherever a job was interrupted.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetlog.schemas import LOG_ENTRIES

PARTITIONS = ["first_load", "last_load", "log_date"]


def is_table_name(entries: str) -> bool:
    """Whether stored entries are named by a catalog table and not by a path."""
    return "/" not in entries


class Part(NamedTuple):
    """The entries of a date that the loads ``first`` to ``last`` brought."""

    first: int
    last: int
    date: str

    def holds(self, other: Part) -> bool:
        return self != other and self.date == other.date and self.first <= other.first and self.last >= other.last

    def folder(self) -> str:
        return f"first_load={self.first}/last_load={self.last}/log_date={self.date}"

    def spec(self) -> str:
        return f"PARTITION (first_load={self.first}, last_load={self.last}, log_date=DATE '{self.date}')"

    def is_row(self) -> Column:
        return (F.col("first_load") == self.first) & (F.col("last_load") == self.last) & (F.col("log_date") == F.lit(self.date).cast("date"))


class EntryTable:
    """The managed table ``name``, created if it is missing. Tables of other
    rows have a ``schema`` that ends in ``log_date``, and their own ``time``."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType = LOG_ENTRIES, time: str = "log_timestamp"):
        self.spark, self.name, self.columns, self.time = spark, name, schema, time
        if not spark.catalog.tableExists(name):
            plain = schema.fields[:-1]
            schema = StructType([*plain, StructField("first_load", LongType()), StructField("last_load", LongType()), schema["log_date"]])
            spark.createDataFrame([], schema).write.partitionBy(*PARTITIONS).format("parquet").saveAsTable(name)

    def location(self) -> str:
        """The folder of the table."""
        rows = self.spark.sql(f"DESCRIBE FORMATTED {self.name}").filter("col_name = 'Location'").collect()
        return rows[0]["data_type"].rstrip("/")

    def parts(self) -> list[Part]:
        """All partitions: a few per date, or one per load since the last compaction."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        specs = [dict(kv.split("=", 1) for kv in row[0].split("/")) for row in rows]
        return [Part(int(s["first_load"]), int(s["last_load"]), s["log_date"]) for s in specs]

    @staticmethod
    def _hidden(parts: list[Part]) -> list[Part]:
        by_date: dict[str, list[Part]] = {}
        for part in parts:
            by_date.setdefault(part.date, []).append(part)
        return [p for same in by_date.values() for p in same if any(q.holds(p) for q in same if q.first < q.last)]

    def _drop(self, parts: list[Part]) -> None:
        if parts:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(p.spec() for p in parts)}")

    def _write(self, entries: DataFrame, first: int, last: int) -> None:
        """Store ``entries`` as those of the loads ``first`` to ``last``."""
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (first_load={first}, last_load={last}, log_date) SELECT * FROM {{entries}}",
                       entries=entries.select(*self.columns.names))

    def add(self, entries: DataFrame, load: int) -> None:
        """Store the entries of a load. Run again, it replaces what it stored;
        loads that were compacted since add nothing. Numbers must grow."""
        self._write(entries.hint("rebalance", F.col("log_date")), load, load)

    def read(self) -> DataFrame:
        """All entries, each once, in the layout of stored entries."""
        table = self.spark.table(self.name)
        for part in self._hidden(self.parts()):
            table = table.filter(~part.is_row())
        return table.select(*self.columns.names)

    def compact(self) -> list[str]:
        """Give every date one partition, its files and rows in order of event
        time, so that a query of one hour skips the others. Returns the dates
        rewritten; those in one partition already are left alone."""
        self._drop(self._hidden(self.parts()))
        parts = self.parts()
        dates = sorted({p.date for p in parts if any(p.date == q.date and p != q for q in parts)})
        order = ["log_date", self.time, "file_path", "byte_offset"]
        self._rewrite(dates, lambda rows: rows.repartitionByRange(*order).sortWithinPartitions(*order))
        return dates

    def change(self, concerned: Column, change: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Rewrite the dates that have ``concerned`` rows with ``change`` applied
        to all their rows, and delete the files before. Returns the dates.

        Rows stay in the file order they have, so none is shuffled."""
        self._drop(self._hidden(self.parts()))
        dates = sorted(str(r[0]) for r in self.read().filter(concerned).select("log_date").distinct().collect())
        self._rewrite(dates, change)
        return dates

    def _rewrite(self, dates: list[str], change: Callable[[DataFrame], DataFrame]) -> None:
        parts = self.parts()
        if not dates:
            return
        first, last = min(p.first for p in parts), max(p.last for p in parts)
        while any((p.first, p.last) == (first, last) for p in parts):
            first -= 1  # what is there stays until the new files are complete
        # Read by path, as Spark does not write to a table that the same query reads.
        folders = [f"{self.location()}/{p.folder()}" for p in parts if p.date in dates]
        rows = self.spark.read.schema(self.columns).option("basePath", self.location()).parquet(*folders)
        self._write(change(rows), first, last)
        self._drop(self._hidden(self.parts()))

    def drop_before(self, date: str) -> None:
        """Delete all entries of dates before ``date`` (``YYYY-MM-DD``)."""
        self._drop([p for p in self.parts() if p.date < date])

    def drop(self) -> None:
        """Delete the table with its entries."""
        self.spark.sql(f"DROP TABLE {self.name}")
