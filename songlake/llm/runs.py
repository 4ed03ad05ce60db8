"""Runs of equal keys in a sorted stream of batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Tables of all consecutive rows that agree in ``keys`` (without NULLs)."""
    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        changed = np.zeros(len(table) + 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            changed[1:-1] |= values[1:] != values[:-1]
            changed[0] |= bool(held) and held[-1][key][-1].as_py() != values[0]
        edges = [0, *np.flatnonzero(changed[1:-1]) + 1, len(table)]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            if held and (k or changed[0]):
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)
