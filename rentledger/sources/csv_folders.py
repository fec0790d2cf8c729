"""Partitioned CSV writer for large numbers of small files on a mounted filesystem.

Without Hadoop's native library, Spark's writer spawns a ``chmod`` process for every local directory and file. It also
moves directories into place sequentially on commit. This module uses Spark to format, distribute and sort the lines,
and has each task write directly to the final partition directories.
"""

import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_folder(column: str, value: object) -> str:
    """Return the escaped Hive-style partition directory name that Spark expects for this value."""
    text = "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)
    return f"{column}=" + _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", text)


def write_csv_folders(
    rows: DataFrame, path: str, partition_by: Sequence[str], options: Mapping[str, str]
) -> None:
    """Write UTF-8 CSV files with headers under ``path``, which must be a new directory mounted on all executors.

    Each file is written to a temporary path and renamed when complete. Final names are stable across task retries.
    """
    data_columns = [name for name in rows.columns if name not in partition_by]
    header = ",".join(data_columns)
    max_records = int(options.get("maxRecordsPerFile", 0))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        records = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for partition_values, group in groupby(records, lambda record: record[:-1]):
            partition_dir = os.path.join(
                path, *map(partition_folder, partition_by, partition_values)
            )
            os.makedirs(partition_dir, exist_ok=True)
            lines, temp_path = (
                record[-1] for record in group
            ), f"{partition_dir}/.attempt-{task.taskAttemptId()}"
            for file_index, first_line in enumerate(lines):
                with open(temp_path, "w", encoding="utf-8", newline="") as file:
                    file.write(f"{header}\n")
                    file.writelines(
                        f"{line}\n"
                        for line in islice(
                            chain([first_line], lines), max_records or None
                        )
                    )
                os.replace(
                    temp_path,
                    f"{partition_dir}/part-{task.partitionId():05d}-{file_index:03d}.csv",
                )
        return iter(())

    line = F.coalesce(F.to_csv(F.struct(*data_columns), dict(options)), F.lit(""))
    rows.sortWithinPartitions(*partition_by).select(
        *partition_by, line.alias("_line")
    ).mapInArrow(write_partition, "nothing int").collect()
