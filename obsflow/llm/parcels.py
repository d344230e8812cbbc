"""Pack many small records into a few rows of arrays to reduce shuffle overhead.

A Spark row has tens of bytes of overhead, which is too much for one record per word of a corpus. Each task
therefore packs its records for a group into a single row (a "parcel") with one array per field.
Partitioning and compression are left to Spark's ``groupBy``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obsflow.llm.arrays import run_starts


def pack_records(groups: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Pack records into one row per ``group`` with one array per field, preserving order within each group."""
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    groups = groups[order]
    group_starts = np.flatnonzero(run_starts(groups))
    offsets = np.append(group_starts, len(groups)).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, pc.take(values, order))
        for name, values in fields.items()
    }
    return pa.record_batch({"group": groups[group_starts]} | arrays)


def unpack_records(packed: pa.Table, *fields: str) -> list[np.ndarray]:
    """Flatten packed rows into one NumPy array per requested field."""
    return [pc.list_flatten(packed[name]).to_numpy() for name in fields]
