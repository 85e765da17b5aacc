"""Split texts into the pre-tokens of byte-level BPE, many texts at a time.

The split pattern of byte-level tokenizers is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Its matches are runs of one character class, but for three rules: one space joins the run
after it, the last white space before other text stands alone, and a contraction is cut from
the letters after it.  That makes the split a few array operations instead of a regular
expression's step for every match.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Code points of Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Characters split at a time; a longer text is split alone and whole.
BLOCK_CHARS = 1_000_000
#: Bytes whose words are hashed at a time; a longer word is hashed alone.
HASHED_BYTES = 1 << 17
#: Primes just below 2^31, and a base for the powers of each.
MODULI = ((2_147_483_647, 1_000_003), (2_147_483_629, 998_244_353))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data`` (bytes); equal spans hash alike wherever they stand.

    One running sum serves all spans, so overlapping spans such as shingles cost no more.
    """
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(int(_BASE), size)[: len(data)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * _powers(int(_INVERSE), size)[starts]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=8)
def _prime_powers(base: int, prime: int, size: int) -> np.ndarray:
    found, step = np.ones(1, np.uint64), base
    while len(found) < size:
        found = np.concatenate([found, found * np.uint64(step) % np.uint64(prime)])
        step = step * step % prime
    return found[:size]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span that tells words apart: two remainders by primes, 62 bits in all.

    The spans follow one another, as words do.  They are hashed a stretch at a time, so memory doesn't
    grow with ``data``; a hash depends on the span's bytes alone.

    Arithmetic modulo a power of two, as in :func:`span_hashes`, is faster, but there are long words with
    few letters that it always confuses.
    """
    found, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + HASHED_BYTES, side="right")))
        found[first:last] = _stretch_hashes(data[begin : ends[last - 1]], starts[first:last] - begin, ends[first:last] - begin)
        first = last
    return found


def _stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = 1 << max(16, int(len(data)).bit_length())
    found = np.zeros(len(starts), np.uint64)
    for prime, base in MODULI:
        p = np.uint64(prime)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _prime_powers(base, prime, size)[: len(data)] % p, out=sums[1:])
        back = _prime_powers(pow(base, -1, prime), prime, size)[starts]
        found = (found << np.uint64(31)) | ((sums[ends] - sums[starts]) % p * back % p)
    return found


@dataclass
class Block:
    """The pre-tokens of some texts: ``data[starts[i]:ends[i]]`` is the i-th, of text ``owner[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct hashes, the index of one pre-token for each, and each pre-token's place among them."""
        hashes = word_hashes(np.frombuffer(self.data, np.uint8), self.starts, self.ends)
        return np.unique(hashes, return_index=True, return_inverse=True)

    def words(self, index: np.ndarray) -> list[bytes]:
        return [self.data[a:b] for a, b in zip(self.starts[index].tolist(), self.ends[index].tolist(), strict=True)]


def split(texts: list[str]) -> Block:
    """The pre-tokens of every text, in order; none for an empty one."""
    joined = "".join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.zeros(len(chars) + 1, bool)  # of a text; one more stands after the last
    first[np.r_[0, np.cumsum(lengths)]] = True
    kinds = _classes()[chars]
    begins = first.copy()
    begins[1:-1] |= kinds[1:] != kinds[:-1]
    last_space = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:-1]) if len(chars) else np.zeros(0, int)
    begins[last_space] = True
    begins[last_space[chars[last_space] == 32] + 1] = False
    quotes = np.flatnonzero((chars == ord("'")) & begins[:-1] & ~first[1:]) if len(chars) else last_space
    for i in quotes.tolist():
        two = joined[i + 1 : i + 3]
        size = 1 if two[:1] in ("s", "t", "m", "d") else 2 if two in ("re", "ve", "ll") and not first[i + 2] else 0
        if size:
            begins[i + 1 : i + 1 + size] = False
            begins[i + 1 + size] = True
    width = np.ones(len(chars), np.int8)
    for limit in (0x7F, 0x7FF, 0xFFFF):
        width += chars > limit
    offsets = np.r_[0, np.cumsum(width)]
    edges = np.flatnonzero(begins)
    owner = np.repeat(np.arange(len(texts)), lengths)[edges[:-1]]
    return Block(joined.encode(), offsets[edges[:-1]], offsets[edges[1:]], owner)


def blocks(lengths: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Ranges of texts, given their lengths, that are split together."""
    start = size = end = 0
    for end, length in enumerate(lengths, 1):
        if size and size + length > BLOCK_CHARS:
            yield start, end - 1
            start, size = end - 1, 0
        size += length
    if start < end:
        yield start, end
