"""Byte-pair merging of one word, and readers for the rank files."""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Callable, Sequence

#: Lower ranks merge first; None: the two don't merge.
PairRank = Callable[[bytes, bytes], int | None]


def merge_pairs(symbols: Sequence[bytes], rank: PairRank) -> list[bytes]:
    """Merge the adjacent pair of lowest rank, the leftmost of equals, until none merges.

    A heap holds the pairs and a linked list the symbols that are left, so a word of n
    symbols takes n log n steps however long it is.
    """
    left = list(symbols)
    n = len(left)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, left[i], left[i + 1]) for i in range(n - 1) if (r := rank(left[i], left[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, a, b = heapq.heappop(heap)
        j = after[i]
        if j >= n or left[i] != a or left[j] != b:
            continue  # one of the two has merged since
        left[i], left[j] = a + b, b""
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank(left[i], left[k])) is not None:
                heapq.heappush(heap, (r, i, left[i], left[k]))
        if (h := before[i]) >= 0 and (r := rank(left[h], left[i])) is not None:
            heapq.heappush(heap, (r, h, left[h], left[i]))
    return [s for s in left if s]


def single_bytes(word: bytes) -> list[bytes]:
    return [word[i : i + 1] for i in range(len(word))]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to id, from the text of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level BPE ``.json`` file stands for.

    Such files write each byte as one printable character: itself where it is printable, else
    the next free one from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_merges(text: str) -> tuple[dict[tuple[bytes, bytes], int], list[str]]:
    """Pairs to merge with their ranks, and the special strings, from a byte-level BPE ``.json`` file."""
    tokenizer = json.loads(text)
    byte_of = byte_characters()

    def token(s: str) -> bytes:
        return bytes(map(byte_of.__getitem__, s))

    pairs = (m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"])
    return {(token(a), token(b)): i for i, (a, b) in enumerate(pairs)}, [t["content"] for t in tokenizer["added_tokens"]]
