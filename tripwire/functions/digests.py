"""Keyed pseudo-random numbers for whole arrays of keys.

The numbers are those of :mod:`tripwire.functions.hashing`: the first eight hex
digits of ``md5("<seed>:<key>")``.  A job that needs them for hundreds of seeds a
row gets them here for a small part of the cost, since every step of the digest
is taken for all keys at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np

_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_TURNS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))


def _first_word(words: list[np.ndarray | None], size: int) -> np.ndarray:
    """First 32 bits of the MD5 of one-block messages, given as 16 words; None stands for zeros."""
    a, b, c, d = (np.full(size, start, np.uint32) for start in _START)
    for i in range(61):  # the last three steps change other words only
        if i < 16:
            mixed, word = d ^ (b & (c ^ d)), i
        elif i < 32:
            mixed, word = c ^ (d & (b ^ c)), (5 * i + 1) % 16
        elif i < 48:
            mixed, word = b ^ c ^ d, (3 * i + 5) % 16
        else:
            mixed, word = c ^ (b | ~d), 7 * i % 16
        mixed += a
        mixed += np.uint32(_SINES[i])
        if words[word] is not None:
            mixed += words[word]
        turn = _TURNS[i // 16][i % 4]
        turned = mixed << np.uint32(turn)
        mixed >>= np.uint32(32 - turn)
        turned |= mixed
        turned += b
        a, b, c, d = d, turned, b, c
    return (b + np.uint32(_START[0])).byteswap()


def keyed_numbers(seeds: Iterable[int], keys: np.ndarray) -> Iterator[np.ndarray]:
    """For each seed, the 32-bit numbers of all ``keys`` (64-bit integers)."""
    digits = keys.astype("S20")
    lengths = np.char.str_len(digits)
    digits = digits.view(np.uint8).reshape(len(keys), 20)
    blocks: dict[int, list[np.ndarray | None]] = {}
    for seed in seeds:
        prefix = f"{seed}:".encode()
        if len(prefix) not in blocks:
            block = np.zeros((len(keys), 64), np.uint8)
            block[:, len(prefix) : len(prefix) + 20] = digits
            ends = lengths + len(prefix)
            block[np.arange(len(keys)), ends] = 0x80
            block[:, 56:58] = (ends * 8).astype("<u2").view(np.uint8).reshape(-1, 2)
            blocks[len(prefix)] = [word if word.any() else None for word in np.ascontiguousarray(block.view("<u4").T)]
        words = list(blocks[len(prefix)])
        for i, start in enumerate(np.frombuffer(prefix.ljust(-len(prefix) % 4 + len(prefix), b"\0"), "<u4")):
            words[i] = start if words[i] is None else words[i] | start
        yield _first_word(words, len(keys))
