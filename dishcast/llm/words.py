"""Words and word hashes of Arrow text columns, found with array operations.

Texts are handled as UTF-8 bytes: a batch is one byte array, a word is a run
of bytes that a 256-entry table marks, and a word's hash is mixed from its
8-byte blocks. No Python string is made for a word, so a pass costs a few
nanoseconds per byte. Hashes depend on the word's bytes alone and are the same
in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about so many bytes, which bounds memory and keeps arrays in cache.
SLICE_BYTES = 1 << 20
#: Words longer than this are hashed one by one.
LONG_WORD = 512

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)

_ALL = np.arange(256)
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)
#: Letters, digits and every byte of a non-ASCII character.
ALNUM = (
    ((_ALL >= 48) & (_ALL <= 57)) | ((_ALL >= 65) & (_ALL <= 90)) | ((_ALL >= 97) & (_ALL <= 122)) | (_ALL >= 128)
)
#: Everything but ASCII white space.
NOT_SPACE = ~((_ALL == 32) | ((_ALL >= 9) & (_ALL <= 13)))
#: ASCII letters and every byte of a non-ASCII character.
LETTERS = ((_ALL >= 65) & (_ALL <= 90)) | ((_ALL >= 97) & (_ALL <= 122)) | (_ALL >= 128)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> _SHIFT)) * _STEP
    values = (values ^ (values >> _SHIFT)) * _STEP
    return values ^ (values >> _SHIFT)


@dataclass
class Words:
    """The words of some texts, in order.

    ``data`` holds the lower-cased bytes followed by eight zero bytes,
    ``offsets`` the texts' bounds in it, ``starts`` and ``ends`` the words'
    bounds, and ``first`` the index of each text's first word (one more entry
    closes the last text).
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, most: int | None = None, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``most`` bytes; each seed gives another hash."""
        lengths = self.ends - self.starts
        if most is not None:
            lengths = np.minimum(lengths, most)
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        out = mix(lengths.astype(np.uint64) * _MIX + np.uint64(seed))
        rest, at, left = None, self.starts, lengths
        while len(left):
            take = np.minimum(left, 8).astype(np.uint64)
            value = blocks[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - take) * np.uint64(8)))
            if rest is None:
                out = mix(out ^ (value * _MIX))
                rest = np.flatnonzero((left > 8) & (left <= LONG_WORD))
                at, left = at[rest] + 8, left[rest] - 8
            else:
                out[rest] = mix(out[rest] ^ (value * _MIX))
                more = left > 8
                rest, at, left = rest[more], at[more] + 8, left[more] - 8
        for i in np.flatnonzero(lengths > LONG_WORD):
            word = self.data[self.starts[i] : self.starts[i] + lengths[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8, salt=bytes([seed])).digest(), "little")
        return out


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, offsets) of about ``most`` bytes each.

    Null texts are empty. A text is never cut, so a longer one makes a slice of its own.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """The words of the texts that ``offsets`` bounds in ``data``: runs of bytes that ``table`` marks."""
    n = len(data)
    padded = np.zeros(n + 8, np.uint8)
    LOWER.take(data, out=padded[:n])
    inside = np.zeros(n + 2, bool)
    table.take(data, out=inside[1 : n + 1])
    own = inside[1 : n + 1]
    begins, closes = own & ~inside[:n], own & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]  # words end where a text ends
    begins[edges] = own[edges]
    closes[edges - 1] = own[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(padded, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text, and each text's bounds among them.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    counts = np.diff(first)
    sums = np.zeros(len(hashes), np.uint64)
    own = np.maximum(counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(own)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], own)
    width = np.repeat(np.minimum(counts, size), own)
    sums = mix(width.astype(np.uint64) * _MIX)
    for k in range(size):
        if counts.min(initial=size) >= size:
            sums = mix(sums * _MIX + hashes[at + k])
        else:
            there = width > k
            sums[there] = mix(sums[there] * _MIX + hashes[at[there] + k])
    return sums, bounds
