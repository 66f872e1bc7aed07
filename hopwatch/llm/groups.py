"""Groups of sorted rows, for tasks that handle many small groups at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, most: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, about ``most`` at a time, no group of equal keys cut."""
    held, count = [], 0
    for batch in batches:
        if count + len(batch) > most and count:
            table = pa.Table.from_batches([*held, batch])
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys == keys[-1], True))
            if cut:
                yield table.slice(0, cut)
            table = table.slice(cut).combine_chunks()
            held, count = table.to_batches(), len(table)
        else:
            held.append(batch)
            count += len(batch)
    if count:
        yield pa.Table.from_batches(held)
