"""The words of an Arrow array of texts as one array, cut out by array operations over all bytes at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words:
    """Words of all texts in order, and the piece that each belongs to; no piece goes beyond its text.

    ``between`` are the bytes that part words, ``breaks`` those that also end a piece.  ``edges`` gives the number of
    words before each text.  A null text has no words.  With ``lower``, A-Z become small letters.
    """

    def __init__(self, texts: pa.Array, between: bytes = BLANKS, breaks: bytes = b"", lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        data = LOWER[data] if lower else data
        outer = np.zeros(256, bool)
        outer[list(between + breaks)] = True
        inside = ~outer[data]
        inner = at[(at > 0) & (at < len(data))]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[inner] = inside[inner]
        ends[:-1] &= ~inside[1:]
        ends[inner - 1] = inside[inner - 1]
        starts = np.flatnonzero(begins)
        sizes = np.flatnonzero(ends) + 1 - starts
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        self.words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
        self.edges = np.searchsorted(starts, at)
        marks = at
        if breaks:
            is_break = np.zeros(256, bool)
            is_break[list(breaks)] = True
            marks = np.union1d(at, np.flatnonzero(is_break[data]))
        self.piece = np.searchsorted(marks, starts, side="right")

    def __len__(self) -> int:
        return len(self.words)

    def reaches(self, n: int) -> np.ndarray:
        """Whether a run of ``n`` words starts at each word."""
        fits, last = np.zeros(len(self), bool), max(0, len(self) - n + 1)
        fits[:last] = self.piece[n - 1:] == self.piece[:last]
        return fits

    def runs(self, n: int) -> pa.Array:
        """The ``n`` words from each word on, joined by a space; fewer where the piece ends before."""
        parts = [self.words]
        for ahead in range(1, min(n, len(self))):
            later = pa.concat_arrays([self.words.slice(ahead), pa.nulls(ahead, pa.large_binary())])
            parts.append(pc.if_else(pa.array(self.reaches(ahead + 1)), later, pa.scalar(None, pa.large_binary())))
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()), null_handling="skip") if len(parts) > 1 else self.words
