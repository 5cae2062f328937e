"""Arrow batches in pieces of bounded text size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_text_size(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches' rows in pieces that hold at most ``most`` bytes of text each, or
    one row. A batch has a fixed number of rows, so long texts can make it huge; memory
    that earlier ones have left unused goes back to the system."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end
