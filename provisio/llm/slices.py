"""Arrow batches of texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, most_bytes: int = 1 << 21) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``most_bytes`` of text, or of one longer text; at least one slice."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, at = np.cumsum(sizes), 0
    while at < len(texts):
        seen = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, seen + most_bytes, side="right")))
        yield texts.slice(at, end - at)
        at = end
    if not len(texts):
        yield texts
