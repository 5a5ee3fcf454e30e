"""Parquet tables with idempotent writes, so jobs can retry after a failure without duplicating or losing rows.

A table is a directory of loads, where each load is a single Spark write::

    delay_facts/era=0/load=00000003-append-<name>/year=2018/part-....parquet

Each load is written to a hidden staging directory and committed by renaming it, so readers never see a partial write.
Files are never deleted: a ``replace`` load only supersedes earlier loads. Concurrent writers are not supported.

Loads are grouped into eras of sixteen. Each era starts with a roll-up that compacts the previous N eras, where N is
the largest power of two that divides the era number. A reader therefore lists and scans only the current era and one
roll-up per set bit of the era number, and a row is rewritten once each time the number of eras doubles.
"""

import re
import uuid
from bisect import bisect
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from railgauge.functions.times import floor_to_multiple
from railgauge.operators.dedupe import first_per_key
from railgauge.operators.joins import null_safe_join
from railgauge.operators.spans import build_pruning_filter, utc_year
from railgauge.schemas import BOOLEAN, INT, STRING, TableSpec, build_struct
from railgauge.session import cached, create_local_df, small_partitions
from railgauge.settings import DAY
from railgauge.sources.folders import Folder

ROLL_UP = "roll-up"
ERA_LOADS = 16
_LOAD_FOLDER = re.compile(r"load=(\d+)-(append|replace|revise)-(.+)")


class Load(NamedTuple):
    """A single committed write."""

    number: int
    kind: str
    name: str

    @property
    def era(self) -> int:
        return self.number // ERA_LOADS

    @property
    def folder(self) -> str:
        return f"era={self.era}/load={self.number:08d}-{self.kind}-{self.name}"


def repartition_by_time(rows: DataFrame, time: str) -> DataFrame:
    """Repartition rows by 32-day period, coalescing small partitions and splitting skewed ones."""
    return (
        rows.withColumn("_period", floor_to_multiple(time, 32 * DAY))
        .hint("rebalance", "_period")
        .drop("_period")
    )


class Table:
    """A Parquet table at ``path``. A write is skipped if its optional ``name`` matches that of a recent load."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._folder = Folder(spark, path)

    def history(self) -> Iterator[Load]:
        """Yield committed loads, newest first. Older eras are listed lazily."""

        def is_era_missing(era: int) -> bool:
            return not self._folder.child(f"era={era}").exists()

        upper_bound = 0
        while not is_era_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        for era in reversed(
            range(
                bisect(
                    range(upper_bound),
                    False,
                    (upper_bound + 1) // 2,
                    key=is_era_missing,
                )
            )
        ):
            yield from reversed(self._loads_of(era))

    def recent_loads(self) -> list[Load]:
        """Return the last sixteen loads, newest first."""
        return list(islice(self.history(), ERA_LOADS))

    def read(
        self, before: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before the recent load named ``before``.

        If ``near`` is given, the scan is pruned to the years and days present in that DataFrame.
        """
        loads = self._visible_loads(before)
        return self._rows(
            loads, self._around(near) if loads and near is not None else F.lit(True)
        )

    def read_loads(self, *loads: Load) -> DataFrame:
        """Read only the rows written by the given loads."""
        return self._scan(loads).select(self.layout.schema.names)

    def unknown(
        self, rows: DataFrame, before: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``rows`` whose key is not in the table, using a null-safe anti join.

        ``near`` is an optional DataFrame to prune the scan with. It must contain all keys of ``rows``
        and should be cheaper to read.
        """
        if not (loads := self._visible_loads(before)):
            return rows
        near = rows if near is None else near
        keys = sorted(self.layout.key, key=lambda name: name != self.layout.time)
        if keys[0] == self.layout.time:
            predicate = self._around(near)
        else:
            # A stored row's timestamp may have been corrected since, so only the key is safe to prune on.
            predicate = F.isnull(keys[0]) | F.col(keys[0]).between(
                *near.agg(F.min(keys[0]), F.max(keys[0])).first()
            )
        # Force a sort-merge join: stored keys compress so well that Spark could underestimate and broadcast them.
        return null_safe_join(
            rows,
            self._rows(loads, predicate).select(keys).hint("merge"),
            keys,
            "left_anti",
        )

    def append(self, rows: DataFrame, name: str | None = None) -> Load:
        """Append ``rows`` without deduplicating them."""
        return self._write(rows, "append", name)

    def insert_new(self, rows: DataFrame, name: str | None = None) -> Load:
        """Insert the ``rows`` whose key is not in the table yet (first write wins). Input keys must be unique."""
        if not any(self.history()):
            return self.append(rows, name)
        with cached(rows.select(self.layout.schema.names)) as candidates:
            return self.append(self.unknown(candidates), name)

    def revise(
        self, rows: DataFrame, name: str | None = None, deleted: Column | None = None
    ) -> Load:
        """Upsert ``rows``, writing tombstones for those that match ``deleted``. Input keys must be unique.

        Only these rows are written; they are merged with older rows on read.
        """
        return self._write(
            rows.withColumn("_deleted", F.lit(deleted).eqNullSafe(True)), "revise", name
        )

    def replace(
        self, rows: DataFrame, name: str | None = None, gathered: bool = False
    ) -> Load:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Set ``gathered`` to skip the shuffle if ``repartition_by_time`` was applied at a cheaper point in the plan.
        """
        return self._write(rows, "replace", name, gathered)

    def compact(self) -> Load:
        """Rewrite the table as a single load, so that readers have no upserts to merge."""
        return self.replace(self.read())

    def _write(
        self, rows: DataFrame, kind: str, name: str | None, gathered: bool = False
    ) -> Load:
        recent = self.recent_loads()
        if committed := [load for load in recent if load.name == name]:
            return committed[0]
        load_number = self._next_number(recent[0]) if recent else 0
        return self._commit(
            rows, Load(load_number, kind, name or uuid.uuid4().hex), gathered
        )

    def _next_number(self, last_load: Load) -> int:
        """Return the next load number. If ``last_load`` ended its era, commit the next era's roll-up first."""
        era, index_in_era = divmod(last_load.number + 1, ERA_LOADS)
        if index_in_era:
            return last_load.number + 1
        visible = self._visible_loads(None)
        start_era = era & (era - 1)
        loads_to_compact = [
            load
            for load in visible
            if load.number > start_era * ERA_LOADS or not start_era
        ]
        if loads_to_compact == visible:
            rows = self._rows(loads_to_compact, F.lit(True))
            kind = "replace"
        else:
            rows = self._merged(loads_to_compact, F.lit(True))
            kind = (
                "revise"
                if any(load.kind == "revise" for load in loads_to_compact)
                else "append"
            )
        return (
            self._commit(
                rows, Load(last_load.number + 1, kind, ROLL_UP), gathered=False
            ).number
            + 1
        )

    def _commit(self, rows: DataFrame, load: Load, gathered: bool) -> Load:
        staging_dir = f"_{uuid.uuid4().hex}"
        columns = self.layout.schema.names + ["_deleted"] * (load.kind == "revise")
        self._save(rows.selectExpr(*columns), f"{self.path}/{staging_dir}", gathered)
        self._folder.child(staging_dir).move_to(self._folder.child(load.folder))
        return load

    def _save(self, rows: DataFrame, path: str, gathered: bool) -> None:
        """Write ``rows`` as Parquet, rebalancing first so that a scan with many tasks does not produce small files."""
        time_col, keys = self.layout.time, self.layout.key
        if time_col is None:
            rebalanced = rows.hint("rebalance")
            (
                rebalanced.sortWithinPartitions(keys[0]) if keys else rebalanced
            ).write.parquet(path)
        else:
            df = (rows if gathered else repartition_by_time(rows, time_col)).withColumn(
                "year", utc_year(time_col)
            )
            # Nested snapshots that are close in time compress so well that a normal partition is too large to sort.
            has_arrays = any(
                isinstance(field.dataType, ArrayType) for field in self.layout.schema
            )
            with small_partitions(rows.sparkSession) if has_arrays else nullcontext():
                df.sortWithinPartitions("year", time_col).write.partitionBy(
                    "year"
                ).parquet(path)

    def _loads_of(self, era: int) -> list[Load]:
        matches = filter(
            None,
            map(_LOAD_FOLDER.fullmatch, self._folder.child(f"era={era}").children()),
        )
        return sorted(Load(int(match[1]), match[2], match[3]) for match in matches)

    def _visible_loads(self, before: str | None) -> list[Load]:
        """Return the loads that make up the table, newest first."""
        history = self.history()
        recent = list(islice(history, ERA_LOADS))
        names = [load.name for load in recent]
        if before in names:
            recent = recent[names.index(before) + 1 :] + list(
                islice(history, ERA_LOADS)
            )
        visible = []
        for load in recent:
            visible.append(load)
            if load.kind == "replace" or load.name == ROLL_UP:
                break
        while visible and visible[-1].name == ROLL_UP and visible[-1].kind != "replace":
            visible.append(self._loads_of(visible[-1].era & (visible[-1].era - 1))[0])
        return visible

    def _rows(self, loads: Sequence[Load], predicate: Column) -> DataFrame:
        rows = self._merged(loads, predicate)
        has_upserts = any(load.kind == "revise" for load in loads)
        return (rows.filter("NOT _deleted") if has_upserts else rows).selectExpr(
            *self.layout.schema.names
        )

    def _merged(self, loads: Sequence[Load], predicate: Column) -> DataFrame:
        """Merge ``loads``, dropping rows superseded by a later upsert and keeping tombstones."""
        rows = self._scan([load for load in loads if load.kind != "revise"]).filter(
            predicate
        )
        if not (upsert_loads := [load for load in loads if load.kind == "revise"]):
            return rows
        keys = self.layout.key
        version = F.substring_index("load", "-", 1).cast("long")
        upserts = self._scan(upsert_loads).filter(predicate)
        if len(upsert_loads) > 1:
            upserts = first_per_key(upserts, keys, -version, "_deleted")
        latest = upserts.select(
            *[F.col(name).alias(f"_later_{name}") for name in keys],
            version.alias("_later"),
        )
        superseded = [
            F.col(name).eqNullSafe(F.col(f"_later_{name}")) for name in keys
        ] + [F.col("_later") > version]
        return (
            rows.join(latest, superseded, "left_anti")
            .withColumn("_deleted", F.lit(False))
            .unionByName(upserts)
        )

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        schema = build_struct(
            self.layout.schema, _deleted=BOOLEAN, era=INT, load=STRING, year=INT
        )
        if not loads:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{load.folder}" for load in loads])

    def _around(self, rows: DataFrame) -> Column:
        if self.layout.time is None:
            return F.lit(True)
        years, time_filter = build_pruning_filter(rows, self.layout.time)
        return F.col("year").isin(years) & time_filter
