"""Merging sorted runs of byte strings without comparing known common prefixes again.

A run is front-coded: each string is stored as the length of the prefix it shares with the
string before it, and the rest. Runs are merged by a loser tree whose players carry the
length of the prefix they share with the last string put out. Of two players the one that
shares more is the smaller; only on a tie are bytes compared, and only behind the shared
prefix.
"""

from __future__ import annotations


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known to be equal."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(keys: list[bytes]) -> list[tuple[int, bytes]]:
    """(shared length, rest) for each of the sorted ``keys``."""
    coded, last = [], b""
    for key in keys:
        shared = shared_prefix(last, key)
        coded.append((shared, key[shared:]))
        last = key
    return coded


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> list[tuple[int, int, bytes, int]]:
    """(run, index in the run, string, prefix shared with the string before it) in sorted order.

    Each run is front-coded, as by :func:`front_code`, from an empty string.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    keys: list[bytes | None] = [run[0][1] if run else None for run in runs] + [None] * (width - len(runs))
    shares, at = [0 if k is not None else -1 for k in keys], [0] * width

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser then carries the prefix it shares with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        x, y = keys[a], keys[b]
        if x is None:
            return a, b
        shared = shared_prefix(x, y, shares[a])
        if len(x) == shared or (len(y) > shared and x[shared] < y[shared]):
            shares[b] = shared
            return a, b
        shares[a] = shared
        return b, a

    losers, round_ = [0] * width, list(range(width))
    node = width
    while len(round_) > 1:
        node //= 2
        games = [play(round_[k], round_[k + 1]) for k in range(0, len(round_), 2)]
        losers[node : node + len(games)] = [loser for _, loser in games]
        round_ = [winner for winner, _ in games]
    winner, out = round_[0], []
    while keys[winner] is not None:
        out.append((winner, at[winner], keys[winner], shares[winner]))
        at[winner] += 1
        if at[winner] < len(runs[winner]):
            shares[winner], rest = runs[winner][at[winner]]
            keys[winner] = keys[winner][: shares[winner]] + rest
        else:
            keys[winner], shares[winner] = None, -1
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return out
