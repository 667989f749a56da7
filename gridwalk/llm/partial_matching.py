"""Prediction by partial matching (PPM): a byte-context trie as sorted arrays.

A text is a stream of bytes: its words, lower-cased, with one space between
them and a line feed as end symbol. The trie holds, for contexts of 0 to
``ORDER`` bytes, how often each byte followed. A byte is coded in the longest
context that knows it; each context that does not know it costs an escape, and
the symbols that context did know are excluded from the shorter ones. Half of
the first occurrence of each symbol is set aside for the escape (PPM method D).

A long context says most where the corpus is large, a shorter one where it is
small, so each byte gets the mean of its probabilities with the longest context
capped at each of ``STARTS`` bytes. What a byte costs depends only on itself and
the ``ORDER`` bytes before it, so whole arrays of such windows are scored at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

ORDER = 6
STARTS = (6, 5, 4)
END = b"\n"
_PAD = b"\0" * ORDER
_AT_A_TIME = 100_000
# Context bytes before a symbol by which the trie can be cut into parts.
PART_CONTEXT = 3
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


def windows(streams: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The window of each byte of the word lists, as an integer whose lowest byte
    is the byte itself, and how many windows each list has."""
    coded = [b" ".join(words) + END for words in streams]
    data = b"\0" + b"".join(_PAD + text for text in coded)
    sizes = np.array([len(text) for text in coded], np.int64)
    # Eight bytes from each place on, of which the first is cut off.
    out = np.ndarray(max(0, len(data) - ORDER - 1), ">u8", data, strides=(1,)).astype(np.uint64) & _low_bytes(ORDER + 1)
    own = np.ones(len(out), bool)
    ends = np.cumsum(sizes + ORDER)[:-1] - ORDER
    own[(ends[:, None] + np.arange(ORDER)).ravel()] = False
    return out[own], sizes


def windows_by_text(streams: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct windows of at most 256 word lists, sorted; where the occurrences
    of each begin; and the list that each occurrence is from. One sort of plain
    integers does it: the list's number is their lowest byte."""
    values, sizes = windows(streams)
    keys = np.sort(values << np.uint64(8) | np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes))
    owner = keys.astype(np.uint8)
    keys >>= np.uint64(8)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], first, owner


def add_counts(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """What ``sum_windows`` does for several lists of sorted, distinct windows."""
    if len(counts) == 1:
        return counts[0]
    values = np.unique(np.concatenate([v for v, _ in counts]))
    total = np.zeros(len(values), np.int64)
    for some, n in counts:
        total[np.searchsorted(values, some)] += n
    return values, total


def count_windows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[first], np.diff(np.append(first, len(values)))


def sum_windows(values: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, sorted, and the sum of ``n`` for each."""
    order = np.argsort(values, kind="stable")
    values, n = values[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[first], np.add.reduceat(n, first) if len(first) else n


def suffix_counts(values: np.ndarray, n: np.ndarray, longest: int, shortest: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Counts for every context length from ``longest``, that of ``values``, to ``shortest``."""
    counts = {}
    for length in range(longest, shortest - 1, -1):
        values, n = counts[length] = sum_windows(values & _low_bytes(length + 1), n)
    return counts


def part_of(values: np.ndarray, parts: int) -> np.ndarray:
    """The part of the trie that knows each window. Windows whose contexts end in
    the same ``PART_CONTEXT`` bytes share one, so a part has whole counts for all
    contexts of that many bytes or more."""
    context = (values >> np.uint64(8)) & _low_bytes(PART_CONTEXT)
    # Sixteen bits, where they are enough, sort fastest.
    return ((context * _SPREAD >> np.uint64(32)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: sorted windows differ little in most bytes."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack_numbers(packed: bytes, dtype: type) -> np.ndarray:
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(dtype).ravel()


@dataclass
class _Level:
    """Contexts of one length, sorted, and the symbols seen after them."""
    grams: np.ndarray      # context and symbol
    gram_log: np.ndarray   # log10 of the symbol's count less one half
    contexts: np.ndarray
    total_log: np.ndarray  # log10 of all counts in the context
    escape: np.ndarray     # log10 of the escape probability
    # The same in the next shorter context once this one's symbols are excluded.
    rest_log: np.ndarray = field(default=None)
    rest_escape: np.ndarray = field(default=None)


class ByteTrie:
    """Built from {context length: (windows of that many bytes and one more, counts)}.

    Every suffix of a window must be there too. Without counts every byte costs
    log10(256)."""

    def __init__(self, counts: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.levels: list[_Level] = []
        shorter = None
        for length in range(ORDER + 1):
            grams, n = counts.get(length, (np.zeros(0, np.uint64), np.zeros(0)))
            order = np.argsort(grams)
            grams, n = grams[order], n[order].astype(float)
            contexts, first, symbols = np.unique(grams >> np.uint64(8), return_index=True, return_counts=True)
            totals = np.add.reduceat(n, first) if len(first) else np.zeros(0)
            level = _Level(grams, np.log10(n - 0.5), contexts, np.log10(totals), np.log10(symbols / 2 / totals))
            if length and len(first):
                parent_grams, parent_n, parent_contexts, parent_totals, parent_symbols = shorter
                known = parent_n[np.searchsorted(parent_grams, grams & _low_bytes(length))]
                at = np.searchsorted(parent_contexts, contexts & _low_bytes(length - 1))
                rest = parent_totals[at] - np.add.reduceat(known, first)
                left = parent_symbols[at] - symbols
                some = left > 0
                level.rest_log = np.where(some, np.log10(np.where(some, rest, 1)), 0.0)
                level.rest_escape = np.where(some, np.log10(np.where(some, left / 2 / np.where(some, rest, 1), 1)), 0.0)
            self.levels.append(level)
            shorter = grams, n, contexts, totals, symbols
        unseen = 256 - len(self.levels[0].grams)
        self.new_symbol = -np.log10(max(1, unseen))
        # What each window seen in training costs.
        top = self.levels[-1].grams
        self.top_costs = np.concatenate([np.zeros(0), *(
            self._mean_log10(top[start:start + _AT_A_TIME]) for start in range(0, len(top), _AT_A_TIME))])

    def log10(self, values: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each window, given the others."""
        top = self.levels[-1].grams
        if not len(top):
            return self._mean_log10(values)
        place = np.minimum(np.searchsorted(top, values), len(top) - 1)
        costs = self.top_costs[place]
        missed = np.flatnonzero(top[place] != values)
        costs[missed] = self._mean_log10(values[missed])
        return costs

    def _mean_log10(self, values: np.ndarray) -> np.ndarray:
        return np.log10(sum(10 ** self.coded_log10(values, start) for start in STARTS) / len(STARTS))

    def coded_log10(self, values: np.ndarray, start: int) -> np.ndarray:
        """log10 probability of each window's last byte, coded from the longest
        known context of at most ``start`` bytes down to the shortest."""
        cost = np.zeros(len(values))
        total, escape = np.zeros(len(values)), np.full(len(values), np.nan)  # nan: no context known yet
        todo = np.arange(len(values))
        for length in range(start, -1, -1):
            level = self.levels[length]
            if not len(level.grams) or not len(todo):
                continue
            gram = values[todo] & _low_bytes(length + 1)
            at = np.minimum(np.searchsorted(level.contexts, gram >> np.uint64(8)), len(level.contexts) - 1)
            known = level.contexts[at] == gram >> np.uint64(8)
            place = np.minimum(np.searchsorted(level.grams, gram), len(level.grams) - 1)
            hit = level.grams[place] == gram
            fresh = np.isnan(escape[todo])
            cost[todo[hit]] += (level.gram_log[place] - np.where(fresh, level.total_log[at], total[todo]))[hit]
            out = known & ~hit
            cost[todo[out]] += np.where(fresh, level.escape[at], escape[todo])[out]
            if length:
                total[todo[out]], escape[todo[out]] = level.rest_log[at[out]], level.rest_escape[at[out]]
            todo = todo[~hit]
        cost[todo] += self.new_symbol
        return cost
