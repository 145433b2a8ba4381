"""Arrow string columns as numpy arrays: pieces of bounded size, words and word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Letters, digits and every byte of a non-ASCII character.
WORDY = np.zeros(256, bool)
WORDY[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
WORDY[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257))
STEP = np.uint64(0x9E3779B97F4A7C15)


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for runs of whole texts of about `limit` bytes.

    A text longer than the limit is a piece of its own. NULL counts as empty.
    """
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64 if wide else np.int32) if at else np.zeros(1, np.int64)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        own = offsets[first : last + 1]
        yield data[own[0] : own[-1]], own - own[0]
        first = last


def text_runs(texts: pa.Array, limit: int = 4 * PIECE_BYTES, most: int = 256) -> Iterator[list[str]]:
    """Yield runs of at most `most` whole texts that have about `limit` bytes at most.

    A text longer than the limit is a run of its own. NULL counts as empty.
    """
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, min(first + most, int(np.searchsorted(ends, before + limit, "right"))))
        yield texts[first:last].to_pylist()
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
    """Starts and ends of the words of all texts, and each text's first word (with the total last)."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = inside[heads]
    ends[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes; `inside` marks the bytes of all words."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    powers = np.cumprod(np.full(int(sizes.max()), STEP))
    place = np.arange(int(sizes.sum())) - np.repeat(firsts, sizes)
    return mix(np.add.reduceat(BYTE_CODES[data[inside]] * powers[place], firsts))


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int):
    """Hashes of each text's runs of `size` words, and each text's first shingle (with the total last).

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    counts = np.diff(first_word)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    at = np.repeat(first_word[:-1] - first[:-1], made) + np.arange(first[-1])
    stop = np.repeat(first_word[1:], made)
    out = np.zeros(first[-1], np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * STEP + np.where(at + k < stop, padded[at + k], np.uint64(0))
    return mix(out), first
