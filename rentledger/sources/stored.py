"""Output tables with atomic commits.

Each write is one Spark job into a new numbered directory, and is committed once its ``_SUCCESS`` marker exists::

    history/commit=00000001-full/retrieved_date=2025-02-28/...        full overwrite
    history/commit=00000002-append/retrieved_date=2025-03-01/...      append
    history/commit=00000003-partial/retrieved_date=2025-02-28/...     partition overwrite
    history/_CURRENT                                                  manifest of active files, one glob per line

Each commit records which earlier directories it retains, so readers need only the latest commit. ``_CURRENT`` is for
external readers. Data is never moved, modified or deleted, so commits are also atomic on object stores, an interrupted
job leaves the last committed state, and a job can read a table while replacing it. Concurrent writers are unsupported.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentledger.operators.joins import salted_join
from rentledger.session import overridden
from rentledger.sources.csv_folders import partition_folder, write_csv_folders
from rentledger.sources.folders import Folder

FULL = "full"
APPEND = "append"
PARTIAL = "partial"

MAX_FOLDERS = 12
"""Number of active directories per partition above which the small ones are compacted."""

_OPEN_FILES = 16
_READS_PER_CORE = 4


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


class StoredTable:
    """A table with a declared schema, stored as a directory of commits.

    The ``partition`` column is the unit of reads and overwrites. It must be a date, which keeps its cardinality
    low regardless of row count. A ``subfolder`` column only adds a directory level within each partition.

    With a ``resolve`` function to deduplicate rows, ``append`` is a merge-on-read upsert that writes only the changes.
    ``resolve`` must return the same result even if it was already applied to any subset of the rows.

    A write with a ``label`` is committed at most once, so micro-batch replays are idempotent. ``notes`` are small
    metadata values stored with a commit and carried forward until a later commit updates them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str | None = None,
        subfolder: str | None = None,
        file_format: FileFormat = PARQUET,
        resolve: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition = partition
        self._subfolder = subfolder
        self._folder_columns = [name for name in (partition, subfolder) if name]
        self.file_format = file_format
        self._resolve = resolve

    def exists(self) -> bool:
        """Return whether the table has at least one successful commit."""
        return self._last_commit() is not None

    def notes(self) -> dict:
        """Return the metadata as of the latest successful commit."""
        commit = self._last_commit()
        return self._record(commit)["notes"] if commit else {}

    def current_folders(self) -> list[str]:
        """Return the active data directories relative to the root, newest first: one per commit and partition."""
        commit = self._last_commit()
        if not commit:
            return []
        added = (
            list(self.root.matching(f"{commit}/*=*")) if self.partition else [commit]
        )
        replaced = (
            set(map(_parse_partition, added)) if commit.split("-")[1] == PARTIAL else ()
        )
        return added + [
            folder
            for folder in self._record(commit)["kept"]
            if _parse_partition(folder) not in replaced
        ]

    def superseded_folders(self) -> list[str]:
        """Return the successful commits that no longer hold active data. A retention policy may delete them."""
        active = {
            self._last_commit(),
            *(folder.partition("/")[0] for folder in self.current_folders()),
        }
        return sorted(
            {
                marker.partition("/")[0]
                for marker in self.root.matching("commit=*/_SUCCESS")
            }
            - active
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``partitions``. Later writes do not affect it."""
        folders = self.current_folders()
        if partitions is not None:
            partition_names = {self._partition_name(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition(folder) in partition_names
            ]
        return self._read(folders)

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition dates in ``rows``."""
        return [value for (value,) in rows.select(self.partition).distinct().collect()]

    def not_yet_stored(
        self, rows: DataFrame, key: Column, partitions: Iterable | None = None
    ) -> DataFrame:
        """Return rows whose ``key`` is not in the table. Scans only ``partitions``, by default those of ``rows``."""
        if not self.exists():
            return rows
        if self.partition and partitions is None:
            partitions = self.partitions_of(rows)
        return _join_on_key(rows, self.read(partitions), key, "anti")

    def append(
        self, rows: DataFrame, label: str = "", clustered: bool = False, **notes
    ) -> None:
        """Append ``rows``. Set ``clustered`` to skip the shuffle when each task covers few table partitions."""
        self._write(
            self._resolve(rows),
            APPEND,
            self.current_folders(),
            label,
            notes,
            (),
            clustered,
        )
        active = self.current_folders()
        partitions = (
            list(folders)
            for _, folders in groupby(
                sorted(active, key=_parse_partition), _parse_partition
            )
        )
        to_compact = [
            folder
            for folders in partitions
            if len(folders) > MAX_FOLDERS
            for folder in self._small(folders)
        ]
        if to_compact:
            self._write(
                self._read(to_compact),
                APPEND,
                [path for path in active if path not in to_compact],
                "",
                {},
            )

    def replace(
        self, rows: DataFrame, label: str = "", clustered: bool = False, **notes
    ) -> None:
        """Overwrite the whole table with ``rows``. See ``append`` for ``clustered``."""
        self._write(self._resolve(rows), FULL, [], label, notes, (), clustered)

    def replace_partitions(
        self, rows: DataFrame, covering: Iterable = (), label: str = "", **notes
    ) -> None:
        """Overwrite the partitions present in ``rows``, plus those in ``covering`` even if that leaves them empty."""
        self._write(rows, PARTIAL, self.current_folders(), label, notes, covering)

    def supersede(
        self,
        rows: DataFrame,
        outdated_df: DataFrame,
        key: Column,
        partitions: Sequence,
        **notes,
    ) -> None:
        """Within ``partitions``, delete existing rows that match ``outdated_df`` on ``key`` and insert ``rows``."""
        existing_df = self.read(partitions)
        if (
            not self.exists()
            or _join_on_key(existing_df, outdated_df, key, "semi").isEmpty()
        ):
            self.append(rows, **notes)
        else:
            retained_df = _join_on_key(existing_df, outdated_df, key, "anti")
            self.replace_partitions(
                retained_df.unionByName(rows.select(*self.schema.names)),
                partitions,
                **notes,
            )

    def compact(self) -> None:
        """Rewrite the current snapshot as a single commit."""
        self.replace(self.read())

    def _small(self, folders: Sequence[str]) -> Sequence[str]:
        """Select directories to compact: the newer half, then older ones until one exceeds the total size selected."""
        sizes = [self.root.size(folder) for folder in folders]
        count = len(folders) // 2 + 1
        while count < len(folders) and sizes[count] <= sum(sizes[:count]):
            count += 1
        return folders[:count]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            )
            return self.spark.range(1).select(*null_columns).where(F.lit(False))
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.root.path, **self.file_format.read_options
        )
        # Cap partition discovery parallelism; by default Spark launches one listing task per directory.
        num_cores = self.spark.sparkContext.defaultParallelism
        with overridden(
            self.spark,
            {
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                    num_cores
                )
            },
        ):
            rows = reader.load(
                [f"{self.root.path}/{folder}" for folder in folders],
                self.file_format.name,
            )
        if self._subfolder:
            # Spark assumes an open cost of several megabytes per file, so small files would create too many tasks.
            rows = rows.coalesce(_READS_PER_CORE * num_cores)
        return self._resolve(rows.select(*self.schema.names))

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        retained_folders: Sequence[str],
        label: str,
        notes: dict,
        covering: Iterable = (),
        clustered: bool = False,
    ) -> None:
        if not (label and any(self.root.matching(f"commit=*-{label}/_SUCCESS"))):
            last_attempt = next(
                self.root.matching("commit=*"), "commit=0"
            ).removeprefix("commit=")
            commit = f"commit={int(last_attempt.split('-')[0]) + 1:08d}-{mode}-{label}".removesuffix(
                "-"
            )
            self.root.write(
                f"{commit}/_RECORD",
                json.dumps({"kept": retained_folders, "notes": self.notes() | notes}),
            )
            for value in covering:
                self.root.make(f"{commit}/{self._partition_name(value)}")
            self._save(
                rows.select(*self.schema.names).to(self.schema), commit, clustered
            )
        file_glob = "*/" * (len(self._folder_columns) - bool(self.partition)) + "part-*"
        self.root.write(
            "_CURRENT",
            "".join(f"{folder}/{file_glob}\n" for folder in self.current_folders()),
        )

    def _save(self, rows: DataFrame, commit: str, clustered: bool) -> None:
        path = f"{self.root.path}/{commit}"
        spark_conf = {}
        if not self._subfolder:
            # Use concurrent writers, so a task sorts its rows only if it exceeds the open file limit.
            spark_conf["spark.sql.maxConcurrentOutputFileWriters"] = str(_OPEN_FILES)
        if self._folder_columns and not clustered:
            # Rebalance so that small partitions get one file each and large ones are split across tasks.
            rows = rows.hint("rebalance", *map(F.col, self._folder_columns))
            # File creation dominates the cost of small files, so spread even small outputs across all cores.
            spark_conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1k"
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            **self.file_format.write_options,
        }
        with overridden(self.spark, spark_conf):
            if (
                self._subfolder
                and self.file_format.name == "csv"
                and path.startswith("file:")
            ):
                write_csv_folders(
                    rows, path.removeprefix("file:"), self._folder_columns, options
                )
                self.root.write(f"{commit}/_SUCCESS", "")
            else:
                rows.write.save(
                    path,
                    self.file_format.name,
                    "append",
                    self._folder_columns,
                    **options,
                )

    def _last_commit(self) -> str | None:
        return next(
            (
                name
                for name in self.root.matching("commit=*")
                if self.root.has(f"{name}/_SUCCESS")
            ),
            None,
        )

    def _record(self, commit: str) -> dict:
        return json.loads(self.root.read(f"{commit}/_RECORD"))

    def _partition_name(self, value: object) -> str:
        return partition_folder(self.partition, value)


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _join_on_key(
    rows: DataFrame, right_df: DataFrame, key: Column, how: str
) -> DataFrame:
    keys = right_df.select(key.alias("_key")).distinct()
    return salted_join(
        rows.withColumn("_key", key), keys, ["_key"], ["_key"], how, salts=1
    ).drop("_key")


def store(rows: DataFrame, path: str, file_format: FileFormat = PARQUET) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema, file_format=file_format)
    table.replace(rows)
    return table.read()
