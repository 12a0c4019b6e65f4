"""Words of many texts at once: where they stand and a 64-bit hash of each, in numpy.

Texts come as Arrow string arrays. All work is on their UTF-8 bytes, so the cost is a few
nanoseconds a byte, and A-Z is folded to a-z without touching any other letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; longer single texts are handled alone.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: A class for each byte; a word is a run of one class, and class 0 is between words.
#: Everything but ASCII white space:
NOT_SPACE = np.ones(256, dtype=np.uint8)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = 0

#: Digits, letters and every non-ASCII character:
ALPHANUMERIC = np.zeros(256, dtype=np.uint8)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = 1

#: The same, with runs of punctuation as words of their own:
WORDS_AND_SIGNS = np.where(ALPHANUMERIC == 1, 1, NOT_SPACE * 2).astype(np.uint8)

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of `texts` texts: text number, first and end byte within the slice, and hash."""

    texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.texts)

    def bounds(self) -> np.ndarray:
        """Word numbers at which each text begins, with the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts())])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of about SLICE_BYTES each; nulls become empty texts."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    row = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        at = 0
        while at < len(chunk):
            to = int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1
            to = min(max(to, at + 1), len(chunk))
            yield row + at, chunk.slice(at, to - at)
            at = to
        row += len(chunk)


def find_words(texts: pa.Array, classes: np.ndarray, fold: bool = True) -> Words:
    """The words of one slice by the given byte classes, with A-Z folded to a-z if asked."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    data, offsets = LOWER[data] if fold else data, offsets - offsets[0]
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = classes[data]
    changes = kind[1:] != kind[:-1]
    changes[offsets] = True
    edges = np.flatnonzero(changes)
    opens = kind[edges + 1] > 0
    opens[-1:] = False
    start, end = edges[opens], edges[np.flatnonzero(opens) + 1]
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(texts), text, start, end, hash_spans(data, start, end), data, offsets)


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those of the same words in texts."""
    spans = [word.encode() for word in words]
    end = np.cumsum([len(span) for span in spans], dtype=np.int64)
    return hash_spans(LOWER[np.frombuffer(b"".join(spans), np.uint8)], end - [len(s) for s in spans], end)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of its first word, hash) of each run of `length` words within one text."""
    count = max(0, len(words.hash) - length + 1)
    first = np.flatnonzero(words.text[:count] == words.text[length - 1 :]) if count else np.zeros(0, np.int64)
    combined = np.zeros(count, np.uint64)
    for step in range(length):
        combined = combined * BASE + words.hash[step : step + count]
    return first, mix(combined[first])


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, the same wherever it stands."""
    power, inverse = _power(BASE, len(data) + 1), _power(BASE_INVERSE, len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def _power(base: np.uint64, length: int) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64; the usual slice length is kept for the next slice."""
    kept = _powers.get(int(base))
    if kept is None or len(kept) < length:
        kept = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if length <= SLICE_BYTES + 1:
            _powers[int(base)] = kept
    return kept
