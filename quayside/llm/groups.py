"""Groups of sorted rows inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, with the row where each group starts and the end of the last.

    A group is a run of rows that agree in the first ``keys`` columns, which hold integers.
    At most one group and one batch are held at a time.
    """
    held: list[pa.RecordBatch] = []

    def table(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(parts)
        changes = np.zeros(max(rows.num_rows - 1, 0), bool)
        for i in range(keys):
            changes |= np.diff(rows.column(i).to_numpy()) != 0
        return rows, np.concatenate(([0], np.flatnonzero(changes) + 1, [rows.num_rows]))

    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(i)[-1].as_py() for i in range(keys)]
        others = np.zeros(batch.num_rows, bool)
        for i in range(keys):
            others |= batch.column(i).to_numpy() != last[i]
        done = int(np.flatnonzero(others)[-1]) + 1 if others.any() else 0  # the last group may go on in the next batch
        if held and (done or [held[-1].column(i)[-1].as_py() for i in range(keys)] != last):
            yield table([*held, batch.slice(0, done)])
            held = []
        elif done:
            yield table([batch.slice(0, done)])
        held.append(batch.slice(done))
    if held:
        yield table(held)
