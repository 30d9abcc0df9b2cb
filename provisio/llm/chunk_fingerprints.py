"""Document fingerprints from content-defined chunks.

A gear hash rolls over the bytes of a text; where its leading bits are zero, a chunk may end.  Chunking is normalised:
before the usual size more bits must be zero, after it fewer.  An insertion moves only the chunks around it, because
every boundary depends on the 32 bytes before it and nothing else.  The fingerprint lists the distinct chunks by digest
and length, and two fingerprints are alike by the shared length over the length of the shorter one (containment).

Defined results: a null or empty text has the empty fingerprint, which is like itself (1) and unlike any other (0);
equal texts have equal fingerprints.  Memory per task is one Arrow batch of texts and a few numbers per byte.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 32
#: Chunk sizes in bytes; none is shorter than the window, so a boundary never looks past the start of its text.
MIN_CHUNK, USUAL_CHUNK, MAX_CHUNK = 32, 64, 512
STRICT_BITS, LOOSE_BITS = 8, 5
#: One random number for each byte value.
GEAR = np.random.default_rng(64).integers(0, 1 << 32, 256, np.uint32)
#: Bytes hashed at once, with the window carried over.
HASHED_AT_ONCE = 1 << 22


def _cut_points(data: bytes) -> tuple[list[int], list[int]]:
    """Positions after which a chunk may end: under the strict rule, and under the loose one."""
    strict, loose = [], []
    for at in range(0, len(data), HASHED_AT_ONCE):
        begin = max(0, at - WINDOW + 1)
        rolled = GEAR[np.frombuffer(data, np.uint8, min(len(data), at + HASHED_AT_ONCE) - begin, begin)]
        width = 1
        while width < WINDOW:
            rolled[width:] += rolled[:-width] << np.uint32(width)
            width *= 2
        ends = np.flatnonzero(rolled < np.uint32(1 << 32 - LOOSE_BITS))
        ends = ends[ends >= at - begin]
        loose += (ends + begin + 1).tolist()
        strict += (ends[rolled[ends] < np.uint32(1 << 32 - STRICT_BITS)] + begin + 1).tolist()
    return strict, loose


def chunk_ends(data: bytes) -> list[int]:
    """End of every chunk of a text's bytes."""
    strict, loose = _cut_points(data)
    ends, at, i, j = [], 0, 0, 0
    while at < len(data):
        i = bisect_left(strict, at + MIN_CHUNK, i)
        if i < len(strict) and strict[i] < at + USUAL_CHUNK:
            at = strict[i]
        else:
            j = bisect_left(loose, at + USUAL_CHUNK, j)
            at = min(loose[j] if j < len(loose) else len(data), at + MAX_CHUNK, len(data))
        ends.append(at)
    return ends


def fingerprint_text(text: str | None) -> str:
    """Distinct chunks as ``digest`` (eight hexadecimal digits) and ``length`` (three), sorted and joined."""
    data = (text or "").encode()
    ends = chunk_ends(data)
    return "".join(sorted({f"{zlib.crc32(data[a:b]):08x}{b - a:03x}" for a, b in zip([0, *ends], ends)}))


def containment(a: str | None, b: str | None) -> float:
    """Length of the chunks that both fingerprints list, over the length of the shorter fingerprint's chunks."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    first, second = ({x[i:i + 11] for i in range(0, len(x), 11)} for x in (a, b))
    length = lambda chunks: sum(int(c[8:], 16) for c in chunks)
    return length(first & second) / min(length(first), length(second))


@F.arrow_udf(T.StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_text(t) for t in texts.to_pylist()], pa.string())


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(list(map(containment, a.to_pylist(), b.to_pylist())), pa.float64())


def chunk_fingerprint(text: Column) -> Column:
    """The fingerprint of a text column as a string."""
    return _fingerprints(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Containment of two fingerprints, between 0 and 1."""
    return _likeness(a, b)
