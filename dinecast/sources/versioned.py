"""Versioned Parquet tables with atomic commits.

Each version is written to its own folder and committed with a marker file. Readers see the previous
version until the commit, so an interrupted write can't corrupt the table. Rewriting the latest version
is a no-op, which makes micro-batch replays idempotent. A table supports one writer at a time.
Files are never modified or deleted, as a reader may still be using them.
"""

import json
import operator
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_date,
    xxhash64,
    year,
)
from pyspark.sql.types import BooleanType, StructType

from dinecast import schemas
from dinecast.operators.joins import anti_join_overlapping
from dinecast.operators.rows import dedupe_keep_first, create_empty_df, union_all
from dinecast.sources import files

_VERSIONS_DIR = "_versions"

# Maps each partition to its folders: a base snapshot followed by later change sets.
_Layout = dict[str, list[str]]


class StaleVersionError(RuntimeError):
    """Raised when writing a version older than the latest, e.g. if a stream lost its checkpoint but kept its tables."""


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: StructType

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max(self._folders(), default=-1)

    def _folders(self, after: int = -1, up_to: int | None = None) -> dict[int, str]:
        names = [
            marker.rpartition("/_")[2]
            for marker in files.glob(self.spark, f"{self.path}/{_VERSIONS_DIR}/_*")
        ]
        folders = {int(name.partition("-")[0]): name for name in names}
        return {
            version: folders[version]
            for version in folders
            if after < version and (up_to is None or version <= up_to)
        }

    def _new_folder(self, version: int) -> str | None:
        """Return a unique folder name for the version, or None if it is already committed."""
        latest = self.version
        if version < latest:
            raise StaleVersionError(
                f"Cannot write version {version} of {self.path}, which is at version {latest}"
            )
        return f"{version:08d}-{uuid.uuid4().hex}" if version > latest else None

    def _commit(self, folder: str, metadata: str = "") -> None:
        files.write_text(self.spark, f"{self.path}/{folder}/_marker", metadata)
        files.move(
            self.spark,
            f"{self.path}/{folder}/_marker",
            f"{self.path}/{_VERSIONS_DIR}/_{folder}",
        )

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)

    def _or_next(self, version: int | None) -> int:
        return self.version + 1 if version is None else version


@dataclass(frozen=True)
class AppendTable(_VersionedTable):
    """An append-only versioned table."""

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append the rows as the given version, which defaults to the next one."""
        if folder := self._new_folder(self._or_next(version)):
            rows.select(*self.schema.names).write.parquet(f"{self.path}/{folder}")
            self._commit(folder)

    def read(self, after: int = -1, up_to: int | None = None) -> DataFrame:
        """Read the rows appended in the version range (`after`, `up_to`], or in all versions by default."""
        return self._scan(self._folders(after, up_to).values(), self.schema)


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key. Keys must not be null.

    If a key is a date, the table is partitioned by its year and each file is sorted by date. Otherwise it is
    hash-partitioned by key into `buckets` partitions. An upsert writes only the given rows as a change set, which
    readers merge with the partition's snapshot. A partition with `max_change_sets` change sets is compacted.
    """

    keys: Sequence[str]
    max_change_sets: int = 16
    buckets: int = 4

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        withdraw: DataFrame | None = None,
        compact: bool = False,
    ) -> None:
        """Insert or update the rows by key, and delete the keys in `withdraw`.

        With `compact`, every partition is rewritten as a new snapshot. Use this for changes too large to broadcast,
        which would otherwise force every later read to shuffle the whole table.
        """
        version = self._or_next(version)
        if not (folder := self._new_folder(version)):
            return
        changes = [rows.select(*self.schema.names, lit(False).alias("_withdrawn"))]
        if withdraw is not None:
            changes.append(withdraw.select(*self.keys, lit(True).alias("_withdrawn")))
        output_df = union_all(changes).withColumn("_age", lit(-version).cast("long"))
        layout = self._layout()
        if compact:
            output_df, layout = (
                union_all(
                    [
                        output_df,
                        anti_join_overlapping(
                            self._current(layout), output_df, self.keys
                        ),
                    ]
                ),
                {},
            )
        elif to_compact := {
            name: layout.pop(name)
            for name in list(layout)
            if len(layout[name]) > self.max_change_sets
        }:
            output_df = union_all(
                [
                    output_df,
                    self._current(to_compact).join(
                        output_df, list(self.keys), "left_anti"
                    ),
                ]
            )
        sorted_df = output_df.withColumn(
            "part", self._partition()
        ).sortWithinPartitions("part", *self._dates())
        sorted_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        for path in files.glob(self.spark, f"{self.path}/{folder}/part=*"):
            name = path.rpartition("/")[2]
            layout.setdefault(name, []).append(f"{folder}/{name}")
        self._commit(folder, json.dumps(layout))

    def read(
        self,
        up_to: int | None = None,
        by: str | None = None,
        pick: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of version `up_to`, or the latest version. Later upserts don't affect the result.

        Set `by` to a key column used in a downstream join or aggregation. Each file is then scanned once, and changes
        are merged within that operation's shuffle. The column should have few rows per value.
        `pick` filters rows before that shuffle, and must depend only on the key columns.
        """
        layout = self._layout(up_to)
        pick = pick or (lambda rows: rows)
        if by is None or all(len(folders) == 1 for folders in layout.values()):
            return pick(self._current(layout))
        stored_df = self._scan(
            [folder for folders in layout.values() for folder in folders],
            self._file_schema(),
        )
        # Rows carried over by compaction have a null `_age`. Treat them as older than any change.
        repartitioned = pick(stored_df).fillna(1, "_age").repartition(by)
        return self._live(
            dedupe_keep_first(
                repartitioned, self.keys, "_age", together=repartitioned.columns
            )
        )

    def read_near(self, rows: DataFrame, up_to: int | None = None) -> DataFrame:
        """Read only the partitions that `rows` map to, each limited to those rows' first month through last date."""
        layout = self._layout(up_to)
        # Spark pushes date filters down via the Julian calendar, which skips some dates but never the first of a month.
        bounds = [
            unix_date(bound)
            for key in self._dates()
            for bound in (trunc(F.min(key), "month"), F.max(key))
        ]
        part_ranges = (
            rows.groupBy(self._partition()).agg(array(*bounds)).collect()
            if layout
            else []
        )
        pruned = self._current(
            {
                name: layout[name]
                for part, _ in part_ranges
                if (name := f"part={part}") in layout
            }
        )
        for key in self._dates():
            filters = [
                col(key).between(*[date_from_unix_date(lit(bound)) for bound in span])
                for _, span in part_ranges
            ]
            pruned = pruned.filter(reduce(operator.or_, filters, lit(False)))
        return pruned

    def changed_after(self, version: int) -> DataFrame:
        """Return the distinct keys upserted or deleted after the given version."""
        stored_df = self._scan(
            self._folders(after=version).values(), self._file_schema()
        )
        return stored_df.filter(col("_age") < -version).select(*self.keys).distinct()

    def superseded(self) -> list[str]:
        """List folders used only by older versions, deletable once no reader or change consumer needs those versions."""
        root = files.qualify_path(self.spark, self.path)
        committed = tuple(f"{root}/{folder}/" for folder in self._folders().values())
        stored = {
            path
            for path in files.glob(self.spark, f"{root}/*/part=*")
            if path.startswith(committed)
        }
        return sorted(
            stored
            - {
                f"{root}/{folder}"
                for folders in self._layout().values()
                for folder in folders
            }
        )

    def _layout(self, up_to: int | None = None) -> _Layout:
        if not (folders := self._folders(up_to=up_to)):
            return {}
        return json.loads(
            files.read_text(
                self.spark, f"{self.path}/{_VERSIONS_DIR}/_{folders[max(folders)]}"
            )
        )

    def _current(self, layout: _Layout) -> DataFrame:
        rows = self._scan(
            [folders[0] for folders in layout.values()], self._file_schema()
        )
        if (depth := max(map(len, layout.values()), default=0)) > 1:
            changes = self._scan(
                [folder for folders in layout.values() for folder in folders[1:]],
                rows.schema,
            )
            if depth > 2:
                changes = dedupe_keep_first(
                    changes, self.keys, "_age", together=changes.columns
                )
            rows = union_all(
                [rows.join(changes, list(self.keys), "left_anti"), changes]
            )
        return self._live(rows)

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~col("_withdrawn").eqNullSafe(True)).select(
            *self.schema.names
        )

    def _file_schema(self) -> StructType:
        return schemas.columns(self.schema, _withdrawn=BooleanType(), _age=schemas.LONG)

    def _dates(self) -> list[str]:
        return [
            name for name in self.keys if self.schema[name].dataType == schemas.DATE
        ][:1]

    def _partition(self) -> Column:
        return (
            year(*self._dates())
            if self._dates()
            else pmod(xxhash64(*self.keys), lit(self.buckets))
        )
