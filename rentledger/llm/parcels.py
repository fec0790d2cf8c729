"""Batch very small records into array columns, where Spark's per-row overhead would exceed the record size."""

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from rentledger.llm.arrays import to_binary_array, flatten_bytes, to_list_array

_INTEGER_TYPES_BY_SIZE = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}


@dataclass(frozen=True)
class ShuffleRecordCodec:
    """Packs and unpacks NumPy records addressed to destinations ``0 .. destinations - 1``.

    Records have ``to`` and ``sender`` in addition to ``fields``. A packed row has a ``receiver`` and one array per
    field. With more than ``fan_out`` destinations, each receiver handles up to ``largest_bundle`` of them to keep
    the arrays long.
    """

    fields: list[tuple[str, str]]
    destinations: int
    fan_out: int
    largest_bundle: int = 1

    @property
    def bundle(self) -> int:
        """The number of consecutive destinations per receiver."""
        return min(ceil(self.destinations / self.fan_out), self.largest_bundle)

    @property
    def schema(self) -> str:
        """The DDL schema of packed rows. Numbers and booleans are stored as signed Spark integers of the same width."""
        dtypes = {name: self._dtype[name] for name in self._dtype.names}
        sql_types = {
            name: "binary" if dt.kind == "V" else _INTEGER_TYPES_BY_SIZE[dt.itemsize]
            for name, dt in dtypes.items()
        }
        return ", ".join(
            [
                "receiver bigint",
                *(
                    f"`{name}` array<{sql_type}>"
                    for name, sql_type in sql_types.items()
                ),
            ]
        )

    def records(self, to: np.ndarray, sender: int, **columns: np.ndarray) -> np.ndarray:
        """Build a structured array of records from one column per field."""
        records = np.empty(len(to), self._dtype)
        for name, values in {"to": to, "sender": sender, **columns}.items():
            records[name] = values
        return records

    def pack(self, records: Iterable[np.ndarray]) -> pa.Table:
        """Pack the records into one row per receiver."""
        records = np.concatenate(list(records))
        records = records[np.argsort(records["to"], kind="stable")]
        receivers, counts = np.unique(
            records["to"].astype(np.int64) // self.bundle, return_counts=True
        )
        columns = {"receiver": receivers}
        for name in records.dtype.names:
            values = np.ascontiguousarray(records[name])
            if values.dtype.kind == "V":
                columns[name] = to_list_array(
                    to_binary_array(values, np.ones(len(values), np.int64)), counts
                )
            else:
                columns[name] = to_list_array(
                    values.view(f"<i{values.itemsize}"), counts
                )
        return pa.table(columns)

    def unpack(self, packed_rows: pa.Table) -> np.ndarray:
        """Unpack rows into a structured array of records."""
        columns = {
            name: packed_rows[name].combine_chunks().flatten()
            for name in self._dtype.names
        }
        records = np.empty(len(columns["to"]), self._dtype)
        for name, values in columns.items():
            dtype = records.dtype[name]
            records[name] = (
                flatten_bytes(values)[0] if dtype.kind == "V" else values.to_numpy()
            ).view(dtype)
        return records

    @property
    def _dtype(self) -> np.dtype:
        return np.dtype([("to", "<u4"), ("sender", "<u4"), *self.fields])
