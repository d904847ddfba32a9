"""Vocabulary pieces of tokenizers: their bytes, and ids remembered by chunk of text.

A text is cut at places that no piece spans, such as before white space. The
ids of a text are then those of its chunks in turn, and chunks repeat far more
often than texts do, so each worker encodes a chunk once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa

# About the bytes of chunks and their ids that a worker remembers before it forgets rare ones,
# and what a chunk takes besides its characters and ids.
MEMORY_BYTES = 64 << 20
CHUNK_BYTES = 200

_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"

# Chunks are white space with the word or the signs after it. A word of Latin
# letters ends before any other ASCII character. Signs end before a letter, but
# for the apostrophe, which may belong to the letters after it, and before white
# space, but for the carriage return, which some pieces hold after signs. All
# else runs to the next white space.
CHUNK = re.compile(
    f"[{_SPACES}]*+(?:[{_LETTERS}]++(?=[\0-\x7f]|$)"
    f"|[!-&(-@\\[-`{{-~]++(?=[{_LETTERS}{_SPACES}]|$)(?!\r)"
    f"|[^{_SPACES}]++(?:\r[{_SPACES}]*+[^{_SPACES}]*+)*+|$)")


class ChunkIds(dict):
    """Ids of whole texts, put together from those of their chunks.

    Several tokenizers can share the chunks; each has its own ids for them.
    When the memory is full, chunks that were seen once or seldom go, so a text
    of ever new words costs no more memory and common words stay known.
    """

    def __init__(self, *encoders: Callable[[str], list[int]], memory: int = MEMORY_BYTES):
        super().__init__()
        self.encoders, self.memory, self.held = encoders, memory, 0
        # Plain arrays: lists of ids between the chunks would leave the freed memory in pieces.
        self.flat = [array("I") for _ in encoders]
        self.lengths = [array("I") for _ in encoders]
        self.seen = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep the chunks seen more often than half of them."""
        kept = self.seen > np.median(self.seen)
        chunks = list(compress(self, kept))
        for k, (flat, lengths) in enumerate(zip(self.flat, self.lengths)):
            lengths = np.array(lengths, np.int64)
            starts = np.cumsum(lengths) - lengths
            ids = np.array(flat, np.uint32)[spread(starts[kept], lengths[kept])]
            self.flat[k] = array("I", ids.tobytes())
            self.lengths[k] = array("I", lengths[kept].astype(np.uint32).tobytes())
        self.clear()
        self.update(zip(chunks, range(len(chunks))))
        self.seen = self.seen[kept] // 2
        self.held = CHUNK_BYTES * len(chunks) + sum(map(len, chunks)) + 4 * sum(map(len, self.flat))

    def __missing__(self, chunk: str) -> int:
        number = self[chunk] = len(self)
        self.held += CHUNK_BYTES + len(chunk)
        for encode, flat, lengths in zip(self.encoders, self.flat, self.lengths):
            ids = encode(chunk) if chunk else []
            flat.extend(ids)
            lengths.append(len(ids))
            self.held += 4 * len(ids)
        return number

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer the ids of all texts in one array, and how many each text has."""
        if self.held > self.memory:
            self.forget()
        chunks = list(map(CHUNK.findall, texts))
        ends = np.cumsum([0, *map(len, chunks)])
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(chunks)), np.int64, ends[-1])
        seen = np.bincount(numbers, minlength=len(self))
        seen[:len(self.seen)] += self.seen
        self.seen = seen
        found = []
        for flat, lengths in zip(self.flat, self.lengths):
            all_lengths = np.array(lengths, np.int64)
            starts = np.cumsum(all_lengths) - all_lengths
            lengths = all_lengths[numbers]
            before = np.concatenate([[0], np.cumsum(lengths)])
            found.append((np.array(flat, np.uint32)[spread(starts[numbers], lengths)],
                          np.diff(before[ends])))
        return found


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of runs with these starts and lengths, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class PieceBytes:
    """The bytes that each id stands for."""

    def __init__(self, pieces: list[bytes]):
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.flat[spread(self.starts[ids], self.lengths[ids])]


def text_groups(batch: pa.RecordBatch, limit: int = 1 << 20,
                column: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with texts, or other values, of about ``limit`` bytes together."""
    sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(False)
    ends = np.cumsum(sizes + 1)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + limit)))
        yield batch.slice(start, end - start)
        start = end
