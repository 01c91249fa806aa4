"""Merge-on-read Parquet tables for safe batch and streaming updates, at a cost proportional to the change.

A table consists of a few ``layer=FIRST-LAST-...`` folders, each holding the inserts, updates and deletes
for a range of versions, sorted by key. A layer is committed once Spark writes its ``_SUCCESS`` marker, so an
interrupted write leaves the previous version readable. Writes are idempotent: committed versions are skipped.

Layers are compacted when the newer ones outgrow an older one, so the layer count and write
amplification grow only logarithmically with table size.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ordersieve.operators.id_ranges import build_id_range_filter
from ordersieve.operators.id_set import LookupIds, match_ids
from ordersieve.operators.ranking import first_per_key
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.session import scoped_settings
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.storage import (
    delete_temp_folder,
    new_temp_folder,
    glob,
    get_folder_size,
)

STARTING_VERSION = 0
# Compact a layer with all newer layers once their combined size reaches this multiple of its size.
MERGE_RATIO = 3


class Layer(NamedTuple):
    """A ``folder`` holding the changes for versions ``first`` through ``last``."""

    first: int
    last: int
    folder: str


class StoredTable:
    """A versioned, single-writer table. Writes are upserts if ``key`` is set, and appends otherwise.

    The starting version and the two latest versions are always readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.key = list(key)
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the base layer has been committed."""
        return any(layer.first == STARTING_VERSION for layer in self._layers())

    def version(self) -> int:
        """Return the latest committed version, or ``STARTING_VERSION`` if there is none."""
        return max((layer.last for layer in self._layers()), default=STARTING_VERSION)

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` is committed and not yet compacted with a later version."""
        return any(layer.last == version for layer in self._layers())

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as the base layer that all changes apply to, unless one already exists."""
        if not self.exists():
            self._write(STARTING_VERSION, STARTING_VERSION, self._kept(df))

    def write_changes(
        self,
        version: int,
        upserts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Insert or replace the rows in ``upserts`` and delete the keys in ``deleted``.

        Layers created and compacted by this run are deleted one write later, once no DataFrame reads them.
        """
        changes = [] if upserts is None else [self._kept(upserts)]
        changes += (
            []
            if deleted is None
            else [deleted.select(*self.key, F.lit(True).alias("deleted"))]
        )
        self._write(
            version,
            version,
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes),
        )
        self.discard_superseded()
        self._merge_before(version)

    def start_anew(self, df: DataFrame, unshuffled: bool = False) -> None:
        """Atomically overwrite the table with ``df`` as a new base layer that supersedes all existing versions.

        Set ``unshuffled`` if ``df`` derives from ``read()`` with unchanged keys and no shuffle. Unless there are
        changes to merge, it is then still range-partitioned and sorted by key, so sampling and sorting are skipped.
        """
        is_range_partitioned = unshuffled and [
            layer.first for layer in self._layers()
        ] == [STARTING_VERSION]
        write = self._write_as_read if is_range_partitioned else self._write
        write(STARTING_VERSION, self.version() + 1, self._kept(df))

    def discard_superseded(self) -> list[str]:
        """Delete this run's obsolete layer folders. Keep those from earlier runs and return their paths."""
        live_folders = {layer.folder for layer in self._layers()}
        pattern = f"{self.folder}/layer=*"
        for folder in set(glob(self.spark, pattern)) - live_folders:
            delete_temp_folder(self.spark, folder)
        return [
            folder for folder in glob(self.spark, pattern) if folder not in live_folders
        ]

    def read(
        self, version: int | None = None, matching: DataFrame | LookupIds | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        If ``matching`` is given, semi-join against it on the first key column, which must be an id.
        The scan then skips the parts of the files that contain no matching id. This evaluates a
        DataFrame several times, so pass a large or frequently reused one as ``LookupIds``.
        """
        layers = self._through(version)
        if matching is None or not layers:
            return self._combined(layers, F.lit(True))
        range_filter = (
            matching.nearby
            if isinstance(matching, LookupIds)
            else build_id_range_filter(matching, self.key[0])
        )
        return match_ids(
            self._combined(layers, range_filter), matching, self.key[0], "left_semi"
        )

    def read_unmerged(self) -> DataFrame:
        """Read all stored rows, including superseded ones.

        Any filter is pushed down to this scan, making it a cheap way to find keys to pass to ``read``.
        """
        return (
            self._scan(self._layers())
            .filter(~F.col("deleted"))
            .select(*self.schema.names)
        )

    def read_changes(
        self, after: int = STARTING_VERSION, end_version: int | None = None
    ) -> DataFrame:
        """Read rows written after version ``after`` that are still current at ``end_version`` (default: latest)."""
        return self._combined(
            self._through(end_version)[len(self._through(after)) :], F.lit(True)
        )

    def _kept(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema).withColumn("deleted", F.lit(False))

    def _combined(self, layers: list[Layer], predicate: Column) -> DataFrame:
        """Merge layers on read. The large oldest layer is not shuffled as long as the changed keys can be broadcast."""
        if self.key and len(layers) > 1:
            unchanged = self._without(
                self._scan(layers[:1]), self._scan(layers[1:]).filter(predicate)
            )
            df = unchanged.unionByName(self._latest(layers[1:]))
        else:
            df = self._scan(layers)
        return df.filter(predicate & ~F.col("deleted")).select(*self.schema.names)

    def _without(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        if [self.schema[name].dataType for name in self.key] == [LongType()]:
            return match_ids(df, changes, self.key[0], "left_anti")
        changed_keys = changes.select(
            [F.col(name).alias(f"_{name}") for name in self.key]
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self.key
        ]
        return df.join(broadcast_if_small(changed_keys), join_condition, "left_anti")

    def _latest(self, layers: list[Layer]) -> DataFrame:
        df = self._scan(layers)
        first_version = F.substring_index("layer", "-", 1).cast("long")
        return (
            first_per_key(df, self.key, [first_version.desc()])
            if self.key and len(layers) > 1
            else df
        )

    def _scan(self, layers: list[Layer]) -> DataFrame:
        schema = (
            StructType(list(self.schema.fields))
            .add("deleted", "boolean")
            .add("layer", "string")
        )
        if not layers:
            return create_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*[layer.folder for layer in layers])

    def _merge_before(self, version: int) -> None:
        candidates = [
            layer
            for layer in self._layers()
            if layer.first > STARTING_VERSION and layer.last < version
        ]
        if len(candidates) > MERGE_RATIO:
            sizes = [get_folder_size(self.spark, layer.folder) for layer in candidates]
            for start in range(len(candidates) - 1):
                if MERGE_RATIO * sizes[start] <= sum(sizes[start + 1 :]):
                    self._write(
                        candidates[start].first,
                        candidates[-1].last,
                        self._latest(candidates[start:]).drop("layer"),
                    )
                    break

    def _write(self, first_version: int, last_version: int, df: DataFrame) -> None:
        if any(
            layer.first <= first_version and last_version <= layer.last
            for layer in self._layers()
        ):
            return
        if self.key:
            # Range-partition base and compacted layers by key. Single-version changes are only sorted within partitions.
            is_long_lived = (
                first_version == STARTING_VERSION or first_version < last_version
            )
            df = df.repartitionByRange(*self.key) if is_long_lived else df
            df = df.sortWithinPartitions(*self.partition_by, *self.key)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            new_temp_folder(f"{self.folder}/layer={first_version}-{last_version}"),
            partitionBy=self.partition_by,
        )

    def _write_as_read(
        self, first_version: int, last_version: int, df: DataFrame
    ) -> None:
        settings = {
            # Avoid packing several files into one task, so each output file is a contiguous slice of an input file.
            "spark.sql.files.openCostInBytes": self.spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            ),
            # Each task then writes to one partition folder. A spare writer stops Spark sorting by partition columns.
            "spark.sql.maxConcurrentOutputFileWriters": 2,
        }
        unkeyed_table = StoredTable(
            self.spark, self.folder, self.schema, partition_by=self.partition_by
        )
        with scoped_settings(self.spark, settings):
            unkeyed_table._write(first_version, last_version, df)

    def _through(self, version: int | None) -> list[Layer]:
        layers = [
            layer
            for layer in self._layers()
            if version is None or layer.first <= version
        ]
        if (
            version not in (None, STARTING_VERSION)
            and layers
            and layers[-1].last > version
        ):
            raise ValueError(
                f"version {version} of {self.folder} has been merged with later ones"
            )
        return layers

    def _layers(self) -> list[Layer]:
        """Return the committed layers not superseded by a wider version range, oldest first."""
        committed, live = [], []
        for marker in glob(self.spark, f"{self.folder}/layer=*/_SUCCESS"):
            first_version, last_version, _ = marker.rpartition("layer=")[2].split("-")
            committed.append(
                Layer(
                    int(first_version),
                    int(last_version),
                    marker.removesuffix("/_SUCCESS"),
                )
            )
        for layer in sorted(committed, key=lambda layer: (layer.first, -layer.last)):
            if not live or layer.first > live[-1].last:
                live.append(layer)
        return live


def upsert_totals(table: StoredTable, version: int, increments: DataFrame) -> None:
    """Add ``increments`` to the previous version's totals, upserting only the affected keys."""
    metric_cols = [name for name in table.schema.names if name not in table.key]
    previous_totals = table.read(version - 1).withColumn("touched", F.lit(False))
    totals = (
        previous_totals.unionByName(increments.withColumn("touched", F.lit(True)))
        .groupBy(*table.key)
        .agg(
            F.max("touched").alias("touched"),
            *[F.sum(name).alias(name) for name in metric_cols],
        )
    )
    table.write_changes(version, totals.filter("touched"))
