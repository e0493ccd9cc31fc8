"""Arrays over a batch of texts: where its words lie, each distinct word once, and sums per text.

Work per distinct word is done once for a batch and spread over all places with
an index, so Python code never loops over the words of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Byte values of ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

#: Printable ASCII characters but the space: letters and digits, and all other marks.
SOLID = np.zeros(256, dtype=bool)
SOLID[33:127] = True
SIGN = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
MARK = SOLID & ~SIGN

#: Texts are handled in runs of about this many bytes, to bound a task's memory.
RUN_BYTES = 1 << 20


@dataclass
class Texts:
    """UTF-8 bytes of several texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def each(self) -> Iterator[bytes]:
        raw = self.data.tobytes()
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            yield raw[start:end]


@dataclass
class Pieces:
    """Parts of texts: ``distinct`` parts, the ``index`` of the part at each place, and the places of each text."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def utf8(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column; a null text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def runs(column: pa.Array, size: int = RUN_BYTES) -> Iterator[Texts]:
    """Split a binary column into runs of whole texts of about ``size`` bytes."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and len(values) else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1)
        end = min(end, len(column))
        yield Texts(data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start])
        start = end


def listed(column: pa.Array) -> list[bytes]:
    """The values of a large binary column without nulls; several times faster than ``to_pylist``."""
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1].tolist()
    raw = column.buffers()[2]
    raw = raw.to_pybytes() if raw is not None else b""
    return [raw[start:end] for start, end in zip(bounds, bounds[1:])]


def per_run(column: pa.Array, work: Callable[[Texts], pa.Array], kind: pa.DataType) -> pa.Array:
    """Apply ``work`` to each run of a column and join the results."""
    done = [work(texts) for texts in runs(column)]
    return pa.concat_arrays(done) if done else pa.array([], kind)


def _encode(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    coded = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def word_places(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in the data: a run of bytes of one text that are not ASCII white space."""
    solid = ~BLANK[texts.data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(solid))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(texts: Texts) -> Pieces:
    """The words of each text."""
    starts, ends = word_places(texts)
    distinct, index = _encode(texts.data[~BLANK[texts.data]], np.concatenate(([0], np.cumsum(ends - starts))))
    return Pieces(distinct, index, np.searchsorted(starts, texts.bounds))


def _cuts(texts: Texts, at: bytes) -> np.ndarray:
    """Places where a text starts or a byte of ``at`` follows something other than white space.

    A place after a multi-byte character is a cut only where that character is a
    letter of the Latin-1 block, so that no run of Unicode white space is parted.
    """
    data = texts.data
    blank = BLANK[data]
    cut = np.isin(np.arange(256), list(at))[data]
    cut[:1] = True
    before = data[:-1]
    plain = (before < 0x80) & ~blank[:-1]
    plain[1:] |= (before[1:] >= 0x80) & (before[:-1] == 0xC3)
    cut[1:] &= plain
    edges = texts.bounds[:-1]
    cut[edges[edges < len(cut)]] = True
    return cut


def _parted(texts: Texts, cut: np.ndarray) -> Pieces:
    starts = np.flatnonzero(cut)
    distinct, index = _encode(texts.data, np.append(starts, len(texts.data)))
    return Pieces(distinct, index, np.searchsorted(starts, texts.bounds))


def chunks(texts: Texts, at: bytes = b"\t\n\v\f\r ") -> Pieces:
    """Cut each text where a byte of ``at`` follows something other than white space; the parts joined give the text."""
    return _parted(texts, _cuts(texts, at))


def bare_words(texts: Texts) -> Pieces:
    """Like ``chunks``, with words also parted from ASCII marks beside them and from a single line break or tab before.

    The split patterns of byte-level BPE never join what is parted here.  An
    apostrophe stays with the letters behind it, as they may be a contraction.
    """
    data, cut = texts.data, _cuts(texts, b"\t\n\v\f\r ")
    before, here = data[:-1], data[1:]
    cut[1:] |= (cut[:-1] & BLANK[before] & (before != 32) & SOLID[here]) | (SIGN[before] & MARK[here]) | (MARK[before] & (before != 39) & SIGN[here])
    return _parted(texts, cut)


def hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each part, the same in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, listed(distinct)), np.uint64, len(distinct))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each two neighbouring ``bounds``."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def spread(values: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the lists ``values[bounds[i]:bounds[i + 1]]`` for each ``i`` of ``index``; also the end of each, from 0."""
    sizes = np.diff(bounds)[index]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    at = np.repeat(bounds[:-1][index] - ends[:-1], sizes)
    at += np.arange(len(at))
    return values[at], ends


def places(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ``sizes[i]`` places from ``first[i]`` on, for each ``i``."""
    ends = np.cumsum(sizes)
    return np.repeat(first - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The parts of ``data`` between neighbouring ``bounds``, counted in items, as binary values."""
    offsets = np.ascontiguousarray(bounds * data.itemsize, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


class Memo:
    """Token ids of text parts that a worker has met: up to ``size`` new ones, and those used while the ``size`` before came in."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], size: int = 100_000):
        self.encode, self.size, self.known, self.older = encode, size, {}, {}

    def __call__(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts one after the other, and the bounds of each part in them."""
        names = listed(parts)
        if len(self.known) > self.size:
            self.known, self.older = {}, self.known
        unseen = [x for x in names if x not in self.known]
        new = [x for x in unseen if x not in self.older]
        self.known.update((x, self.older[x]) for x in unseen if x in self.older)
        self.known.update(zip(new, self.encode(new), strict=True))
        ids = [self.known[x] for x in names]
        return np.frombuffer(b"".join(ids), np.uint32), np.concatenate(([0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)))


def encode_texts(texts: Texts, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Byte-level BPE ids of several texts, and the bounds of each text in them."""
    found = bare_words(texts)
    ids, ends = spread(*memo(found.distinct), found.index)
    return ids, ends[found.bounds]


def rolling(values: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of every ``width`` neighbouring values.

    Hashes of windows of 1, 2, 4, ... values are combined, so the cost grows with
    the logarithm of the width.
    """
    if len(values) < width:
        return np.zeros(0, np.uint64)
    block, size, out, done = values.astype(np.uint64), 1, None, 0
    while True:
        shift = np.uint64(pow(base, size, 1 << 64))
        if width & size:
            if out is None:
                out = block
            else:
                out = out[: len(values) - done - size + 1] * shift + block[done:]
            done += size
        if done == width:
            return out
        block = block[:-size] * shift + block[size:]
        size *= 2


def inside(bounds: np.ndarray, width: int) -> np.ndarray:
    """Whether each window of ``width`` places lies within one text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return text[: max(0, len(text) - width + 1)] == text[width - 1 :]


def covered(hit: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a window of ``width`` places that is ``hit``."""
    change = np.zeros(length + 1, np.int32)
    starts = np.flatnonzero(hit)
    change[starts] += 1
    np.subtract.at(change, starts + width, 1)
    return np.cumsum(change[:-1]) > 0
