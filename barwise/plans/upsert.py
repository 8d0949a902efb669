"""Stored "latest version per key" tables, merged incrementally and exactly once.

A store is a folder of versions and an append-only commit log (itself a small Parquet
table). The rows are divided into parts, for bars by month. A merge reads and rewrites
only the parts that its new rows fall into, in a fresh, uniquely named version folder.
A manifest in that folder names the files of every part, new and old, and those with the
ids of all source units (e.g. responses) applied so far. Only then one commit row naming
the version is appended. Readers take the manifest of the highest committed number.

That gives the guarantees incremental jobs need without a table format:

* a run that stops at any point before its commit row leaves the previous version
  current, so a restart redoes exactly the unapplied units;
* applied ids are committed together with the rows, so a unit is never applied twice,
  and a unit delivered twice counts once;
* merging keeps, per key, the row with the greatest ordering struct (for bars: latest
  ``fetched_at``, then larger ``response_id``, then later list position), so an older
  fetch arriving late never overwrites a newer one, and re-running on the same input
  leaves the table unchanged.

The store never deletes anything. :meth:`KeyedStore.retired` lists the files that no
current part needs any more, for whoever cleans up once no reader uses them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators.current import current_bars
from barwise.sources.payloads import bar_elements


# Marks a head argument the caller did not read; the store reads it itself.
_UNREAD = object()
# The month of a bar's timestamp in UTC, such as 2024-01, in any session time zone.
MONTH_OF_BAR = "substring(string(date_from_unix_date(int(floor(timestamp / 86400000)))), 1, 7)"
# Folders of applied ids after which a merge writes them as one.
MOST_ID_FOLDERS = 50


class Version(NamedTuple):
    """A committed state of a store: the folder of each part and those of the applied ids."""

    seq: int
    parts: dict[str, str]
    applied: list[str]


@dataclass(frozen=True)
class KeyedStore:
    """A folder of committed versions of a table with one row per key.

    ``part`` is a SQL expression over the key columns that says which part a row
    belongs to. Its values name folders, and there should be few enough for a list,
    such as months.
    """

    root: str
    keys: tuple[str, ...]
    order: tuple[str, ...]
    unit: str = "response_id"
    part: str = "'all'"

    @property
    def _log(self) -> str:
        return f"{self.root.rstrip('/')}/_commits"

    def head(self, spark: SparkSession) -> Version | None:
        """The latest committed version, or None."""
        try:
            log = spark.read.parquet(self._log)
        except AnalysisException:
            return None
        last = log.agg(F.max(F.struct("seq", "folder")).alias("h")).first()["h"]
        if last is None:
            return None
        files = spark.read.parquet(f"{last.folder}/manifest").collect()
        parts = {row.part: row.folder for row in files if row.part is not None}
        return Version(last.seq, parts, [row.folder for row in files if row.part is None])

    def rows(self, spark: SparkSession) -> DataFrame | None:
        head = self.head(spark)
        return None if head is None else spark.read.parquet(*head.parts.values())

    def pending(self, spark: SparkSession, source: DataFrame, head=_UNREAD) -> DataFrame:
        """Rows of ``source`` whose unit has not been applied yet."""
        head = self.head(spark) if head is _UNREAD else head
        if head is None:
            return source
        return source.join(spark.read.parquet(*head.applied), self.unit, "left_anti")

    def merge(self, spark: SparkSession, candidates: DataFrame, units: DataFrame, head=_UNREAD) -> bool:
        """Merge candidate rows from new units; commit a new version.

        ``candidates`` has the store's columns; ``units`` lists the ids of
        the units they came from (duplicates allowed); callers filter the
        source to unapplied units first (see :meth:`pending`). Merging by
        ``max`` is idempotent, so a candidate from an applied unit changes
        nothing. Returns False when no new unit was applied. ``head`` may
        pass the store's current head, read once by the caller.
        """
        head = self.head(spark) if head is _UNREAD else head
        seq, parts, applied = head or Version(0, {}, [])
        units = units.select(self.unit).distinct()
        if applied:
            units = units.join(spark.read.parquet(*applied), self.unit, "left_anti")
        if units.isEmpty():
            return False
        folder = f"{self.root.rstrip('/')}/versions/{seq + 1:010d}-{uuid.uuid4().hex[:12]}"
        columns = candidates.columns
        touched = {row.part for row in candidates.select(F.expr(self.part).alias("part")).distinct().collect()}
        stored = [path for part, path in parts.items() if part in touched]
        if stored:
            candidates = spark.read.parquet(*stored).select(*columns).unionByName(candidates)
        # A part's rows go to few files, and a large part to several tasks.
        merged = self._latest(candidates).select(*columns, F.expr(self.part).alias("_part")).hint("rebalance", "_part")
        merged.write.partitionBy("_part").parquet(f"{folder}/rows")
        if not (touched or parts):
            # Responses without any row still make a table: an empty one.
            merged.drop("_part").write.parquet(f"{folder}/rows/_part=none")
            touched = {"none"}
        if len(applied) >= MOST_ID_FOLDERS:
            units, applied = units.unionByName(spark.read.parquet(*applied)), []
        units.write.parquet(f"{folder}/applied")
        files = {**parts, **{part: f"{folder}/rows/_part={part}" for part in touched}}
        manifest = [*files.items(), *[(None, path) for path in (*applied, f"{folder}/applied")]]
        spark.createDataFrame(manifest, "part string, folder string").coalesce(1).write.parquet(f"{folder}/manifest")
        spark.createDataFrame([(seq + 1, folder)], "seq long, folder string").write.mode("append").parquet(self._log)
        return True

    def _latest(self, candidates: DataFrame) -> DataFrame:
        """The row with the greatest order columns of every key."""
        others = [c for c in candidates.columns if c not in self.keys and c not in self.order]
        best = candidates.groupBy(*self.keys).agg(F.max(F.struct(*self.order, *others)).alias("_w"))
        return best.select(*self.keys, *[F.col(f"_w.{c}").alias(c) for c in [*self.order, *others]])

    def retired(self, spark: SparkSession) -> list[str]:
        """Folders of earlier committed versions that the current one does not use."""
        head = self.head(spark)
        if head is None:
            return []
        folders = [row.folder for row in spark.read.parquet(self._log).select("folder").collect()]
        listed = spark.read.parquet(*[f"{folder}/manifest" for folder in folders]).select("folder").distinct().collect()
        return sorted({row.folder for row in listed} - {*head.parts.values(), *head.applied})


def current_bar_store(root: str) -> KeyedStore:
    """Store of current bars keyed by (symbol, timestamp)."""
    return KeyedStore(root, keys=("symbol", "timestamp"), order=("fetched_at", "response_id", "index"), part=MONTH_OF_BAR)


def bar_candidates(payloads: DataFrame) -> DataFrame:
    """Current bars of a set of responses, with the winning list position."""
    bars = current_bars(bar_elements(payloads))
    return bars.select(*schemas.CURRENT_BAR_COLUMNS, "index")


def upsert_current_bars(spark: SparkSession, store: KeyedStore, payloads: DataFrame) -> bool:
    """Apply every not-yet-applied response of ``payloads`` to the store."""
    head = store.head(spark)
    new = store.pending(spark, payloads, head)
    return store.merge(spark, bar_candidates(new), new.select("response_id"), head)


def current_table(spark: SparkSession, store: KeyedStore) -> DataFrame:
    """The stored current bars in the published column order."""
    rows = store.rows(spark)
    if rows is None:
        return spark.createDataFrame([], _current_schema())
    return rows.select(*schemas.CURRENT_BAR_COLUMNS)


def _current_schema():
    from pyspark.sql import types as T

    types = {
        "symbol": T.StringType(),
        "date": T.DateType(),
        "timestamp": T.LongType(),
        "number_of_trades": T.IntegerType(),
        "response_id": T.LongType(),
        "fetched_at": T.TimestampType(),
    }
    return T.StructType(
        [T.StructField(c, types.get(c, T.DoubleType())) for c in schemas.CURRENT_BAR_COLUMNS]
    )
