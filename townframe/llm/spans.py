"""Finding strings that several places share, without listing every string.

A window is a string of fixed length (bytes or words). Among the short strings inside
a window, the one with the smallest hash is its anchor. Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so a text falls into few runs:
stretches of windows with one anchor. Runs are compared instead of windows.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 30) - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, prime: np.uint64, n: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), int(prime))) % prime])
    return found


class Hashes:
    """Hashes of any stretch of a sequence of 64-bit codes, equal for equal content.

    Two polynomials, each modulo a prime just below 2^32, so that products fit 64 bits. Modulo
    a power of two, some regular sequences would share their hash whatever the base.
    """

    _primes = (np.uint64(4294967291), np.uint64(4294967279))
    _bases = (0x9E3779B9, 0x85EBCA6B)
    _tables = [(np.ones(1, np.uint64), np.ones(1, np.uint64))] * 2

    def __init__(self, codes: np.ndarray):
        n = len(codes) + 1
        if len(Hashes._tables[0][0]) < n:
            Hashes._tables = [(_powers(b, p, n), _powers(pow(b, -1, int(p)), p, n)) for b, p in zip(Hashes._bases, Hashes._primes, strict=True)]
        self.sums = []
        for (powers, _), prime, half in zip(Hashes._tables, Hashes._primes, (codes & np.uint64(0xFFFFFFFF), codes >> np.uint64(32)), strict=True):
            sums = np.zeros(n, np.uint64)
            np.cumsum(half * powers[: n - 1] % prime, out=sums[1:])
            self.sums.append(sums)

    def _mixed(self, totals: list[np.ndarray], inverses: list[np.ndarray], length: np.ndarray) -> np.ndarray:
        low, high = (t % p * i % p for t, p, i in zip(totals, Hashes._primes, inverses, strict=True))
        return mixed((high << np.uint64(32) | low) + length)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of the codes from each ``start`` up to its ``end``; lengths count too."""
        return self._mixed([s[end] - s[start] for s in self.sums], [t[1][start] for t in Hashes._tables], (end - start).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Of all stretches of one length."""
        last = len(self.sums[0]) - length
        return self._mixed([s[length:] - s[:-length] for s in self.sums], [t[1][:last] for t in Hashes._tables], np.uint64(length))


def text_codes(data: np.ndarray) -> np.ndarray:
    """A code for each byte."""
    return _BYTE_CODES[data]


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def word_codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code, start, end) of each word in a text's bytes; words end at ASCII white space."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.diff(np.concatenate(([1], blank, [1])).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    return Hashes(text_codes(data)).of(start, end), start, end


def runs(hashes: Hashes, firsts: np.ndarray, window: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor, over sequences laid end to end.

    ``firsts`` has the start of each sequence and the end of the last. Returns, for each
    run, ``of`` (number of the sequence), ``start`` (within it), ``count`` (of windows),
    ``anchor`` and ``content`` (hashes of the anchor and of all that the windows cover).
    """
    n = int(firsts[-1]) - window + 1
    empty = np.zeros(0, dtype=np.int64)
    if n <= 0:
        return {"of": empty, "start": empty, "count": empty, "anchor": empty, "content": empty}
    small = (hashes.every(anchor) & ~_PLACE) | np.arange(int(firsts[-1]) - anchor + 1, dtype=np.uint64)
    width, have = window - anchor + 1, 1
    while have < width:
        step = min(have, width - have)
        small = np.minimum(small[:-step], small[step:])
        have += step
    place = (small & _PLACE).astype(np.int64)
    lengths = np.diff(firsts)
    of = np.repeat(np.arange(len(lengths)), lengths)[:n]
    inside = np.arange(n) + window <= firsts[1:][of]
    begins = np.ones(n, dtype=bool)
    begins[1:] = (place[1:] != place[:-1]) | (of[1:] != of[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(begins)
    count = np.diff(np.append(start, n))
    stays = inside[start]
    start, count = start[stays], count[stays]
    at = place[start]
    return {
        "of": of[start], "start": start - firsts[of[start]], "count": count,
        "anchor": hashes.of(at, at + anchor).view(np.int64),
        "content": hashes.of(start, start + count + window - 1).view(np.int64),
    }
