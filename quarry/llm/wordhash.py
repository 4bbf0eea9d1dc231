"""Words, shingles and n-grams of whole texts as 64-bit hashes, computed on byte arrays.

A batch of texts is one UTF-8 byte array with offsets. Words are runs of bytes
of the same class, found and hashed for the whole batch with a few array
operations instead of one Python step per word. Two different words share a
hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII blanks that end a word: space and U+0009 to U+000D.
BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}


def lower_table() -> np.ndarray:
    """Byte to byte: A-Z become a-z, all else stays."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def blank_classes() -> np.ndarray:
    """Byte classes: 0 for blanks, 1 for everything else."""
    table = np.ones(256, dtype=np.uint8)
    table[list(BLANKS)] = 0
    return table


def word_and_mark_classes() -> np.ndarray:
    """Byte classes: 0 for blanks and controls, 1 for letters and digits (and all non-ASCII), 2 for marks."""
    table = np.full(256, 2, dtype=np.uint8)
    table[:33] = 0
    table[48:58] = table[65:91] = table[97:123] = table[128:] = 1
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and n+1 offsets of a string column; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes together, or one longer text."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1)
        yield low, high
        low = high


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _POWERS[name] = np.cumprod(table, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def hash_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray,
               fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hash, first byte, byte length) of each word, in order.

    A word is a longest run of bytes of one class above 0; it never crosses
    from one text into the next. ``fold`` maps bytes before hashing.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none.astype(np.uint64), none, none
    kind = classes[data]
    new = np.empty(len(data), dtype=bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    firsts = offsets[:-1]
    new[firsts[firsts < len(data)]] = True
    at = np.flatnonzero(new)
    ends = np.append(at[1:], len(data))
    hashes = np.empty(len(at), dtype=np.uint64)
    low = 0
    while low < len(at):  # runs of about SLICE_BYTES together keep the power tables small
        high = max(low + 1, int(np.searchsorted(ends, at[low] + SLICE_BYTES, side="right")))
        begin, end = int(at[low]), int(ends[high - 1])
        up, down = _powers(end - begin)
        part = data[begin:end]
        value = (fold[part] if fold is not None else part).astype(np.uint64)
        value += np.uint64(1)
        value *= up[:end - begin]
        local = at[low:high] - begin
        hashes[low:high] = np.add.reduceat(value, local) * down[local]
        low = high
    words = kind[at] > 0
    at, ends, hashes = at[words], ends[words], hashes[words]
    text = np.searchsorted(offsets, at, side="right") - 1
    return text, mix(hashes), at, ends - at


def hash_shingles(text: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each run of ``width`` words; a text of fewer words gives one run of all."""
    n = len(words)
    if not n:
        return text, words
    steps = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.zeros(n, dtype=np.uint64)
    length = np.zeros(n, dtype=np.int64)
    for j in range(min(width, n)):
        same = text[j:] == text[:n - j]
        whole[:n - j] += np.where(same, words[j:] * steps[j], np.uint64(0))
        length[:n - j] += same
    first = np.empty(n, dtype=bool)
    first[0] = True
    np.not_equal(text[1:], text[:-1], out=first[1:])
    keep = (length == width) | first
    return text[keep], mix(whole[keep] + length[keep].astype(np.uint64))


def bounds(text: np.ndarray, n: int) -> np.ndarray:
    """n+1 positions: where each text's entries begin in an array ordered by text number."""
    return np.searchsorted(text, np.arange(n + 1))
