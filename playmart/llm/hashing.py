"""Vectorized hashing of words and word shingles, for use inside Spark tasks.

Words are the runs of bytes between ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), after A-Z is lower-cased. A whole
batch of texts is hashed at once with numpy, so no Python loop runs per word.
Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_U = np.uint64
_P = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
#: For each byte, whether it stands between words.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: As above, with all ASCII characters but digits and letters between words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(27)
    h *= _U(0x94D049BB133111EB)
    h ^= h >> _U(31)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(n, np.uint64)
    done, step = 1, base & (2**64 - 1)
    while done < n:
        k = min(done, n - done)
        out[done:done + k] = out[:k] * _U(step)
        done, step = done + k, step * step & (2**64 - 1)
    return out


_WINDOW = 1 << 16
_POW = _powers(_P, _WINDOW)
_INV = _powers(pow(_P, -1, 2**64), _WINDOW)


@dataclass
class Words:
    """The words of a list of texts, in reading order.

    ``hashes``, ``start`` and ``end`` have one entry per word; the latter two
    are places in ``data``, the joined bytes of all texts. The words of text i
    stand at ``offsets[i]:offsets[i + 1]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """``hashes`` and ``offsets`` of the words between white space."""
    words = scan(texts)
    return words.hashes, words.offsets


def scan(texts: list[bytes | None], between: np.ndarray = WHITE_SPACE) -> Words:
    """Find and hash every word of every text. A null text has no words."""
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", np.uint8)
    raw = LOWER[data]
    inside = ~between[raw]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    # A word's hash is the sum of byte codes times powers of a base, taken
    # relative to the word's start. Powers restart in windows of fixed size;
    # the inverse power moves each sum back to the start of its word.
    codes = _BYTE[raw]
    for at in range(0, len(codes), _WINDOW):
        codes[at:at + _WINDOW] *= _POW[:len(codes) - at]
    sums = np.empty(len(raw) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes, out=sums[1:])
    h = (sums[end] - sums[start]) * _INV[start & (_WINDOW - 1)]
    crossing = np.flatnonzero((start // _WINDOW) != ((end - 1) // _WINDOW))
    for i in crossing:  # at most one word per window, or a word longer than one
        word = _BYTE[raw[start[i]:end[i]]]
        total = 0
        for at in range(0, len(word), _WINDOW):
            part = word[at:at + _WINDOW]
            total += int((part * _POW[:len(part)]).sum(dtype=np.uint64)) * pow(_P, at, 2**64)
        h[i] = total & (2**64 - 1)
    sizes = np.fromiter((len(t) + 1 if t else 1 for t in texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    offsets = np.concatenate([[0], np.searchsorted(start, ends)])
    return Words(mix(h + (end - start).astype(np.uint64)), offsets, start, end, data)


def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    words, offsets = word_hashes(texts)
    rolled = words.copy()
    for i in range(1, width):
        rolled[:-i] = rolled[:-i] * _U(_P) + words[i:]
    rolled = mix(rolled)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= width:
            s = np.sort(rolled[a:b - width + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            h = _U(b - a)
            for w in words[a:b]:
                h = h * _U(_P) + w
            out.append(mix(np.array([h], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and, for every input value, its place among them."""
    order = np.argsort(values)
    ranked = values[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(first) - 1
    return ranked[first], place


def slices(texts, most_bytes: int = 1 << 20):
    """Cut a list of byte strings into runs of about ``most_bytes``, so that work arrays stay small.

    Yields (start, end) positions. A longer text is a run of its own.
    """
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t or b"")
        if size and size + n > most_bytes:
            yield start, i
            start, size = i, 0
        size += n + 1
    if start < len(texts):
        yield start, len(texts)
