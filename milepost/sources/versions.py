"""Idempotent appends and upserts on plain files.

Each write has a numeric ID, such as a run or micro-batch ID, and goes to its own directory.
It is committed once Spark writes the success marker. Committed directories are immutable.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.sources import storage

# Rewrite the snapshot once the accumulated changes reach this fraction of its size.
COMPACTION_RATIO = 0.25

# Write IDs of the directories this process has created and not yet deleted, per disposable table.
_created_folders: dict[str, set[int]] = {}


@dataclass(frozen=True)
class NumberedFolders:
    """An append-only table at ``path``, partitioned into ``<label>=<write_id>`` directories."""

    spark: SparkSession
    path: str
    label: str = "batch"
    file_format: str = "parquet"
    disposable: bool = False

    def folder(self, write_id: int) -> str:
        """Return the partition directory for the given write."""
        return f"{self.path}/{self.label}={write_id}"

    def has(self, write_id: int) -> bool:
        """Return whether the given write is committed."""
        return storage.is_complete(self.spark, self.folder(write_id))

    def newest_first(
        self, before: int | None = None, after: int | None = None
    ) -> Iterator[int]:
        """Yield committed write IDs in descending order, within optional exclusive bounds."""
        names = storage.glob_names(self.spark, f"{self.path}/{self.label}=*")
        for n in sorted((int(name.partition("=")[2]) for name in names), reverse=True):
            if (
                (before is None or n < before)
                and (after is None or n > after)
                and self.has(n)
            ):
                yield n

    def append(self, df: DataFrame, write_id: int, **options: str) -> bool:
        """Write ``df`` unless ``write_id`` is already committed. Return whether it was written."""
        if self.has(write_id):
            return False
        storage.safe_overwrite_writer(df, self.folder(write_id)).save(
            format=self.file_format, **options
        )
        if self.disposable:
            _created_folders.setdefault(self.path, set()).add(write_id)
        return True

    def read(self, write_ids: Sequence[int], schema: StructType) -> DataFrame:
        """Read the given writes, with the write ID in a partition column named by ``label``."""
        partitioned_schema = StructType(list(schema)).add(self.label, "long")
        reader = self.spark.read.schema(partitioned_schema).option(
            "basePath", self.path
        )
        return reader.load([self.folder(n) for n in write_ids], format=self.file_format)

    def discard_all_but(self, retained_ids: Collection[int]) -> None:
        """If disposable, delete the partitions this process created, except ``retained_ids``."""
        for write_id in _created_folders.get(self.path, set()).difference(retained_ids):
            storage.delete_owned_folder(self.spark, self.folder(write_id))
            _created_folders[self.path].remove(write_id)


Layers = dict[NumberedFolders, list[int]]
KeyFilter = Callable[[DataFrame], DataFrame]


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, updated by versioned upserts.

    An upsert writes only the changed rows, which reads merge with the latest full snapshot. To keep
    reads fast, change sets are compacted into one when their count exceeds ``max_change_sets``.
    The snapshot is rewritten only when the changes reach a fraction of its size, so compaction
    cost scales with change volume rather than table size.

    If ``keep_history`` is False, each compaction deletes files superseded by the previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        max_change_sets: int = 16,
        keep_history: bool = True,
    ) -> None:
        self._spark = spark
        self._layout = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)
        self._max_change_sets = max_change_sets
        self._snapshots, self._folded, self._changes = (
            NumberedFolders(
                spark, f"{path}/{name}", "version", disposable=not keep_history
            )
            for name in ("snapshots", "folded", "changes")
        )

    def has(self, version: int) -> bool:
        """Return whether the upsert with this version has been applied."""
        return self._changes.has(version) or self._snapshots.has(version)

    def read(
        self, before: int | None = None, only: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Read the current table, or its state before the given version.

        ``only`` filters rows by key. It is pushed down to each layer before the merge, so the
        rest of the table is never shuffled.
        """
        layers = self._layers(before)
        if not layers[self._snapshots]:
            null_columns = [F.lit(None).alias(name) for name in self._layout.names]
            return self._conform(self._spark.range(1).select(*null_columns).limit(0))

        df = only(self._snapshots.read(layers[self._snapshots], self._layout)).drop(
            "version"
        )
        if layers[self._folded] or layers[self._changes]:
            changes = self._latest_changes(layers, only)
            df = df.join(changes, self._key, "left_anti").unionByName(changes)
        return df.select(*self._layout.names)

    def upsert(self, changes: DataFrame, version: int) -> bool:
        """Upsert ``changes``, which must have one row per key.

        Returns False without writing if this version has already been applied.
        """
        if self.has(version):
            return False
        layers = self._layers()
        if not layers[self._snapshots]:
            return self._snapshots.append(self._conform(changes), version)
        if any(
            version < committed
            for versions in layers.values()
            for committed in versions
        ):
            raise ValueError(
                f"Version {version} is older than the table's latest version."
            )

        self._changes.append(self._conform(changes), version)
        if len(layers[self._changes]) >= self._max_change_sets:
            self._fold(version)
            for layer, versions in layers.items():
                layer.discard_all_but({version, *versions})
        return True

    def _layers(self, before: int | None = None) -> Layers:
        """Return the versions to merge: a snapshot, a compacted change set and later changes."""
        layers, after = {}, None
        for layer in (self._snapshots, self._folded):
            latest = next(layer.newest_first(before, after), None)
            layers[layer], after = ([], after) if latest is None else ([latest], latest)
        return {
            **layers,
            self._changes: list(self._changes.newest_first(before, after)),
        }

    def _latest_changes(self, layers: Layers, only: KeyFilter) -> DataFrame:
        change_layers = [
            layer for layer in (self._folded, self._changes) if layers[layer]
        ]
        dfs = [layer.read(layers[layer], self._layout) for layer in change_layers]
        changes = only(dfs[0] if len(dfs) == 1 else dfs[0].union(dfs[1]))
        if len(layers[self._folded]) + len(layers[self._changes]) == 1:
            return changes.drop("version")
        value_columns = [name for name in self._layout.names if name not in self._key]
        return changes.groupBy(*self._key).agg(
            *(F.max_by(c, "version").alias(c) for c in value_columns)
        )

    def _fold(self, version: int) -> None:
        layers = self._layers()
        snapshot_bytes, *change_bytes = (
            sum(storage.size(self._spark, layer.folder(v)) for v in versions)
            for layer, versions in layers.items()
        )
        if sum(change_bytes) >= COMPACTION_RATIO * snapshot_bytes:
            self._snapshots.append(self.read(), version)
        else:
            self._folded.append(self._latest_changes(layers, lambda df: df), version)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self._layout]
        )
