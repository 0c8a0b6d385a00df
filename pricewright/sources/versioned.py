"""A versioned Parquet table that is updated incrementally, with one commit per load."""

import hashlib
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from pricewright.sources import files
from pricewright.sources.formats import create_local_dataframe

PARTITION_COLUMN = "part"
FOLDERS_PER_COMPACTION = 8
RETAINED_VERSIONS = 3
# Maps each partition to its data folders, oldest first, and each folder to the number of appends it contains.
PartitionManifest = dict[str, dict[str, int]]
CombineFunction = Callable[[DataFrame, DataFrame], DataFrame]


class PartitionLayout(NamedTuple):
    """A SQL expression for the partition key, and the columns by which each file is sorted."""

    part: str = "NULL"
    order: tuple[str, ...] = ()

    def column(self) -> Column:
        return coalesce(expr(self.part).cast("string"), lit("none")).alias(
            PARTITION_COLUMN
        )


def partition_by_month(date_column: str) -> PartitionLayout:
    return PartitionLayout(f"trunc({date_column}, 'month')", (date_column,))


def bucket_by_product(num_buckets: int) -> PartitionLayout:
    return PartitionLayout(
        f"pmod(xxhash64(stock_code), {num_buckets})", ("stock_code",)
    )


def _select_folders_to_compact(folders: dict[str, int]) -> dict[str, int]:
    """Select folders to compact on the next append. Tiered compaction leaves O(log n) folders after n appends."""
    selected: dict[str, int] = {}
    while True:
        tier_folders = {
            name: append_count
            for name, append_count in folders.items()
            if append_count == 1 + sum(selected.values())
        }
        if len(tier_folders) < FOLDERS_PER_COMPACTION - 1:
            return selected
        selected |= tier_folders


class VersionedTable:
    """A partitioned Parquet table with a journal (commit log) that tracks its current data folders.

    A load writes the affected partitions to a new folder and then commits atomically by appending one journal entry.
    Other partitions are neither read nor written. Loads are idempotent: reapplying one is a no-op. If two loads
    start from the same version, the second to commit fails (optimistic concurrency).

    By default, a load is shuffled by partition key to reduce the file count. ``placed=True`` skips the shuffle,
    which suits large loads: each task then writes a file to every partition for which it has rows.

    Data written by this instance is deleted once none of the last ``RETAINED_VERSIONS`` versions references it.
    Folders from other writers or earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        layout: PartitionLayout = PartitionLayout(),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.layout = layout
        self._journal = files.Journal(spark, f"{folder}/journal")
        self._written: dict[files.ManagedFolder, set[str]] = {}
        self._readable: deque[PartitionManifest] = deque(maxlen=RETAINED_VERSIONS)

    @property
    def last_load(self) -> str | None:
        return self._version()["load"]

    def has_load(self, load_id: str) -> bool:
        """Return whether a load was committed: its pre-commit marker must point to a journal entry with the same ID."""
        marker_path = self._note(load_id)
        version_number = (
            files.read_text(self.spark, marker_path)
            if files.exists(self.spark, marker_path)
            else ""
        )
        return (
            bool(version_number)
            and self._journal.entry(int(version_number), {}).get("load") == load_id
        )

    def read(self, parts_of: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions of ``parts_of``. It stays valid after the next load."""
        manifest = self._version()["parts"]
        return self._rows(
            manifest if parts_of is None else self._touched(manifest, parts_of)
        )

    def merge(
        self,
        load_id: str,
        incoming_df: DataFrame,
        combine: CombineFunction,
        touching: DataFrame | None = None,
        placed: bool = False,
    ) -> None:
        """Overwrite the affected partitions with ``combine(existing rows, incoming_df)``.

        ``touching`` (default: ``incoming_df``) determines the affected partitions. Rows for other partitions are appended.
        """
        if not self.has_load(load_id):
            version = self._version()
            affected_partitions = self._touched(
                version["parts"], incoming_df if touching is None else touching
            )
            self._commit(
                version,
                load_id,
                combine(self._rows(affected_partitions), incoming_df),
                affected_partitions,
                placed,
            )

    def append(self, load_id: str, df: DataFrame, placed: bool = False) -> None:
        """Append rows, periodically compacting a partition's small folders into one."""
        if not self.has_load(load_id):
            self._commit(self._version(), load_id, df, {}, placed)

    def replace(self, load_id: str, df: DataFrame, placed: bool = False) -> None:
        """Overwrite the entire table."""
        if not self.has_load(load_id):
            version = self._version()
            self._commit(version, load_id, df, version["parts"], placed)

    def _version(self) -> dict:
        version = self._journal.latest(
            {"number": 0, "load": None, "layout": self.layout.part, "parts": {}}
        )
        if version.get("layout") != self.layout.part:
            raise ValueError(
                f"{self.folder} is split by {version.get('layout')}, not by {self.layout.part}"
            )
        return version

    def _note(self, load_id: str) -> str:
        return f"{self.folder}/loads/{hashlib.sha256(load_id.encode()).hexdigest()}"

    def _touched(self, manifest: PartitionManifest, df: DataFrame) -> PartitionManifest:
        if not manifest or self.layout == PartitionLayout():
            return manifest
        partition_keys = df.select(self.layout.column()).distinct().collect()
        return {
            partition: manifest[partition]
            for (partition,) in partition_keys
            if partition in manifest
        }

    def _rows(self, manifest: PartitionManifest) -> DataFrame:
        if not manifest:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = [
            f"{self.folder}/data/{name}/{PARTITION_COLUMN}={partition}"
            for partition, folders in manifest.items()
            for name in folders
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(
        self,
        version: dict,
        load_id: str,
        df: DataFrame,
        replaced_partitions: PartitionManifest,
        placed: bool,
    ) -> None:
        manifest = {
            partition: folders
            for partition, folders in version["parts"].items()
            if partition not in replaced_partitions
        }
        compaction_candidates = {
            partition: selected
            for partition, folders in manifest.items()
            if (selected := _select_folders_to_compact(folders))
        }
        to_compact = self._touched(compaction_candidates, df)
        output_df = (
            df.select(*self.schema.names)
            .union(self._rows(to_compact))
            .select("*", self.layout.column())
        )
        # Rebalancing splits a large partition across tasks and writes a small one as a single file.
        sorted_df = (
            output_df if placed else output_df.hint("rebalance", PARTITION_COLUMN)
        ).sortWithinPartitions(PARTITION_COLUMN, *self.layout.order)
        data_folder = files.ManagedFolder(self.spark, f"{self.folder}/data")
        (
            output_df if self.layout == PartitionLayout() else sorted_df
        ).write.partitionBy(PARTITION_COLUMN).parquet(data_folder.path)

        written_partitions = {
            name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in files.list_matching_names(
                self.spark, f"{data_folder.path}/{PARTITION_COLUMN}=*"
            )
        }
        for partition in written_partitions:
            compacted_folders = to_compact.get(partition, {})
            remaining_folders = {
                name: append_count
                for name, append_count in manifest.get(partition, {}).items()
                if name not in compacted_folders
            }
            manifest[partition] = remaining_folders | {
                data_folder.name: 1 + sum(compacted_folders.values())
            }
        version_number = version["number"] + 1
        files.write_text(self.spark, self._note(load_id), str(version_number))
        self._journal.append(
            version | {"number": version_number, "load": load_id, "parts": manifest},
            version_number,
        )
        self._written[data_folder] = written_partitions
        self._readable.append(manifest)
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        for data_folder, written_partitions in list(self._written.items()):
            referenced_partitions = {
                partition
                for partition in written_partitions
                if any(
                    data_folder.name in manifest.get(partition, ())
                    for manifest in self._readable
                )
            }
            if referenced_partitions:
                for partition in written_partitions - referenced_partitions:
                    data_folder.remove(f"{PARTITION_COLUMN}={partition}")
                self._written[data_folder] = referenced_partitions
            else:
                data_folder.remove()
                del self._written[data_folder]
