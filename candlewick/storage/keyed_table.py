"""Upserts and deletes on plain Parquet, with cost proportional to change size, not table size."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.operators.series import Transform
from candlewick.operators.skew import join_lookup
from candlewick.storage import filesystem

log = logging.getLogger(__name__)

DELETED = "_deleted"
VERSION = "_version"

# Number of delta directories at one level that triggers compaction into the next level.
FOLDERS_PER_LEVEL = 8

_VERSION_DIR_PATTERN = re.compile(r"(\d+)-(?:base|level(\d+))")


class _VersionDir(NamedTuple):
    """A version directory. `level` is None for a base, which is a full table snapshot."""

    version: int
    level: int | None
    path: str


class KeyedTable:
    """A merge-on-read table where the latest write of a key replaces all its earlier rows.

    Each write creates a new version directory, committed by Spark's `_SUCCESS` marker. Writes are
    therefore atomic and never affect running reads. Concurrent writers are not supported. The first
    directory is the base, which only `compact` rewrites. Later ones hold deltas and, unless
    `keep_history` is set, are compacted automatically as they accumulate. The columns in `summed`
    are summed across the versions merged by either kind of compaction.

    Files are sorted by `order`, which defaults to the key. If `order` is given, the base is also
    range-partitioned by it, so filters on those columns can skip files.

    `time` may name a non-null key column for which each write covers a range per combination of
    the other key columns. A full read then shuffles only the rows in overlapping time ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        columns: str,
        *,
        order: Sequence[str] = (),
        summed: Sequence[str] = (),
        keep_history: bool = False,
        time: str | None = None,
    ) -> None:
        self._spark, self._path = spark, path
        self._key = list(key)
        self._order = list(order or key)
        self._is_ranged = bool(order)
        self._summed = summed
        self._keep_history = keep_history
        self._time = time
        self._schema = StructType.fromDDL(
            f"{columns}, {DELETED} boolean, {VERSION} int"
        )

    def upsert(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Atomically upsert `df` and delete the keys in `removed` that are not in `df`."""
        changes = df.withColumn(DELETED, F.lit(False))
        if removed is not None:
            tombstones = removed.select(*self._key).withColumn(DELETED, F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.change(changes)

    def change(self, df: DataFrame, is_range_partitioned: bool = False) -> None:
        """Write a change set whose `DELETED` column marks each row as an upsert or a delete.

        Set `is_range_partitioned` to skip the shuffle if `df` is already range-partitioned by the
        sort order.
        """
        is_base = self.is_unwritten()
        if self._is_ranged and is_base and not is_range_partitioned:
            df = df.repartitionByRange(*self._order)
        self._write(df, None if is_base else 0)
        if not self._keep_history:
            self._fold_full_levels()

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Return a snapshot of the table; later writes do not change the result.

        `key_filter` may filter rows by key before versions are resolved, which avoids shuffling
        the rest of the table.
        """
        folders = self._live_folders()
        df = key_filter(self._scan(folders)) if key_filter else self._scan(folders)
        resolve = (
            self._latest_by_stretch if self._time and not key_filter else self._latest
        )
        latest = resolve(df) if len(folders) > 1 else df
        return latest.where(f"NOT {DELETED}").drop(DELETED, VERSION)

    def history(self) -> DataFrame:
        """Return all row versions not removed by compaction, with `DELETED` and `VERSION`."""
        return self._scan(self._live_folders())

    def is_unwritten(self) -> bool:
        return not self._live_folders()

    def compact(self) -> None:
        """Merge the deltas into a new base, after which a full read needs no shuffle."""
        if len(live := self._live_folders()) > 1:
            self._fold(live, None)

    def obsolete_folders(self) -> list[str]:
        """List superseded and abandoned directories, safe to delete once earlier reads finish."""
        live = self._live_folders()
        latest = live[0].version if live else 0
        return [
            old.path
            for old in self._folders()
            if old.version < latest and old not in live
        ]

    def _latest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(F.desc(VERSION))
        )
        return df.withColumn("_age", version_rank).where("_age = 1").drop("_age")

    def _latest_by_stretch(self, df: DataFrame) -> DataFrame:
        """Return the latest rows per key, shuffling only where time ranges overlap.

        A row outside the time range of all later writes is already the latest and is not shuffled.
        If it falls in the range of earlier writes, only a tombstone is shuffled to delete their
        rows for that key.
        """
        time = F.col(self._time)
        series_key = [name for name in self._key if name != self._time]
        version_window = Window.partitionBy(*series_key).orderBy(VERSION)
        earlier = version_window.rowsBetween(Window.unboundedPreceding, -1)
        later = version_window.rowsBetween(1, Window.unboundedFollowing)
        time_ranges = df.groupBy(*series_key, VERSION).agg(
            F.min(F.min(time)).over(earlier).alias("_earlier_from"),
            F.max(F.max(time)).over(earlier).alias("_earlier_until"),
            F.min(F.min(time)).over(later).alias("_later_from"),
            F.max(F.max(time)).over(later).alias("_later_until"),
        )
        time_ranges = time_ranges.withColumn("_is_last", F.col("_later_from").isNull())
        joined = join_lookup(df, time_ranges, [*series_key, VERSION], "left")
        no_overlap = F.col("_is_last") | ~time.between(
            F.col("_later_from"), F.col("_later_until")
        )
        is_latest = no_overlap.eqNullSafe(True)
        latest = joined.where(is_latest)
        overlapping = joined.where(~is_latest).select(df.columns)
        superseding = latest.where(
            time.between(F.col("_earlier_from"), F.col("_earlier_until"))
        )
        tombstones = superseding.select(*self._key, VERSION, F.lit(True).alias(DELETED))
        resolved = self._latest(
            overlapping.unionByName(tombstones, allowMissingColumns=True)
        )
        return latest.select(df.columns).unionByName(resolved)

    def _fold_full_levels(self) -> None:
        while True:
            latest, *older = self._live_folders()
            same_level = [
                latest,
                *(folder for folder in older if folder.level == latest.level),
            ]
            if latest.level is None or len(same_level) < FOLDERS_PER_LEVEL:
                return
            self._fold(same_level, latest.level + 1)

    def _fold(self, folders: Sequence[_VersionDir], level: int | None) -> None:
        log.info("Folding %d folders of %s", len(folders), self._path)
        totals = {
            name: F.sum(name).over(Window.partitionBy(*self._key))
            for name in self._summed
        }
        compacted = self._latest(self._scan(folders).withColumns(totals))
        self._write(compacted.repartitionByRange(*self._order), level)

    def _scan(self, folders: Sequence[_VersionDir]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(folder.path for folder in folders)
        )

    def _folders(self) -> list[_VersionDir]:
        """List all version directories, newest first."""
        names = sorted(filesystem.list_dir(self._spark, self._path), reverse=True)
        return [
            _VersionDir(
                int(match[1]), match[2] and int(match[2]), f"{self._path}/{match[0]}"
            )
            for match in filter(None, map(_VERSION_DIR_PATTERN.fullmatch, names))
        ]

    def _live_folders(self) -> list[_VersionDir]:
        """List the committed directories that have not been superseded, newest first.

        A committed delta supersedes earlier ones at lower levels; a base supersedes all before it.
        """
        live: list[_VersionDir] = []
        for folder in self._folders():
            is_base = folder.level is None
            is_superseded = live and not is_base and folder.level < live[-1].level
            if not is_superseded and filesystem.exists(
                self._spark, f"{folder.path}/_SUCCESS"
            ):
                live.append(folder)
                if is_base:
                    break
        return live

    def _write(self, df: DataFrame, level: int | None) -> None:
        version = max((folder.version + 1 for folder in self._folders()), default=0)
        folder = f"{self._path}/{version:010d}-{'base' if level is None else f'level{level}'}"
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self._schema
        )
        (
            df.withColumn(VERSION, F.lit(version))
            .selectExpr(*cast_exprs)
            .sortWithinPartitions(*self._order)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(folder)
        )
        log.debug("Wrote %s", folder)
