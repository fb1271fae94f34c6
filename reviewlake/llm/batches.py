"""Arrow batches in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_text_size(batches: Iterable[pa.RecordBatch], size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in parts with about `size` bytes of text each, or with one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype("i8")
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=0))
        ends = np.unique(np.r_[0, cuts, batch.num_rows])
        for at, end in zip(ends[:-1], ends[1:], strict=True):
            yield batch.slice(at, end - at)
