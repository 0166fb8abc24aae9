"""Whole groups of rows from sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: list[str], target: int = 20_000) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by `keys`: as many groups as
    give about `target` rows, one if it is larger. With `target` 1, one group each."""
    held: list[pa.RecordBatch] = []
    rows = 0

    def starts(batch: pa.RecordBatch, before: pa.RecordBatch | None) -> np.ndarray:
        """Row numbers at which a new group begins."""
        new = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
            new[0] |= before is None or before.column(key)[-1].as_py() != batch.column(key)[0].as_py()
        return np.flatnonzero(new)

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        begun = 0
        for start in starts(batch, last):
            if rows + start - begun >= target and (held or start > begun):
                if start > begun:
                    held.append(batch.slice(begun, start - begun))
                yield pa.Table.from_batches(held)
                held, rows, begun = [], 0, start
        held.append(batch.slice(begun))
        rows += batch.num_rows - begun
        last = batch
    if held:
        yield pa.Table.from_batches(held)
