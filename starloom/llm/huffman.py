"""Canonical, length-limited Huffman codes for token ids, coded in bulk."""

from __future__ import annotations

import numpy as np

LONGEST = 18
#: Tokens between two checkpoints, from each of which decoding can start.
STRIDE = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The best code length of each symbol, at most ``longest`` bits; 0 if it never occurs.

    Package-merge: at each level, pairs of the level before compete with the
    symbols; a symbol's length is how often it is among the cheapest.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols don't fit codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    level, own = weights, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate((weights, pairs))
        order = np.argsort(both, kind="stable")
        level = both[order]
        own.append(order < len(used))
    chosen, found = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for symbols in reversed(own):
        n = int(symbols[:chosen].sum())
        found[:n] += 1
        chosen = 2 * (chosen - n)
    lengths[used] = found
    return lengths


class Code:
    """Codes in order of length, then symbol: lengths alone define them."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.longest = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (self.longest - lengths[order].astype(np.int64))
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (self.longest - lengths[order].astype(np.int64))
        #: What any ``longest`` bits start with: symbol * 32 + length.
        self.table = np.repeat((order << 5 | lengths[order]).astype(np.uint32), spans)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Packed bits as bytes, and the bit at which every ``STRIDE``-th token starts."""
        if not len(ids):
            return np.zeros(0, np.uint8), np.zeros(0, np.uint64)
        bits = self.lengths[ids].astype(np.uint64)
        ends = np.cumsum(bits)
        at = ends - bits
        value = self.codes[ids] << (np.uint64(64) - (at & np.uint64(31)) - bits)
        word = (at >> np.uint64(5)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        out[word[first]] = np.add.reduceat(value >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").view(np.uint8)[: int(ends[-1] + np.uint64(7)) // 8], at[::STRIDE]

    def decode(self, packed: np.ndarray, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """All stretches between checkpoints at once, one token of each per step."""
        data = np.concatenate((packed, np.zeros(8, np.uint8))).astype(np.uint32)
        window = data[:-3] << np.uint32(24) | data[1:-2] << np.uint32(16) | data[2:-1] << np.uint32(8) | data[3:]
        out = np.zeros((STRIDE, len(checkpoints)), np.uint32)
        at, shift = checkpoints.astype(np.int64), np.uint32(32 - self.longest)
        for step in range(min(STRIDE, n)):
            if step == (n - 1) % STRIDE + 1:
                at = at[:-1]  # the last stretch is shorter
            found = self.table[(window[at >> 3] << (at & 7).astype(np.uint32)) >> shift]
            out[step, : len(at)] = found >> np.uint32(5)
            at = at + (found & np.uint32(31))
        return out.T.ravel()[:n]
