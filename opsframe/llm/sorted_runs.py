"""Arrow batches regrouped so that rows with one key arrive together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_keys(batches: Iterable[pa.RecordBatch], key: str, rows: int = 100_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``key``; no key is in two tables."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.argmax(keys == keys[-1]))
        if last or (len(held) > 1 and held[-2].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, last)])
            held, count = [batch.slice(last)], batch.num_rows - last
    if held:
        yield pa.Table.from_batches(held)
