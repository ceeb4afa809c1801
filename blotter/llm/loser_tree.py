"""Merging many sorted runs with one comparison for each level of a loser tree."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any


def merge_runs(runs: Iterable[Iterable[Any]]) -> Iterator[Any]:
    """All items of the sorted ``runs`` in order; of equal items, that of the earlier run first.

    Inner nodes keep the run that lost there, so replacing the winner replays
    only its own path to the root.
    """
    sources = [iter(r) for r in runs]
    k = len(sources)
    if not k:
        return
    done = object()
    heads = [next(s, done) for s in sources]

    def beats(a: int, b: int) -> bool:
        if heads[a] is done or heads[b] is done:
            return heads[b] is done and (heads[a] is not done or a < b)
        return heads[a] < heads[b] or (a < b and not heads[b] < heads[a])

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while heads[best] is not done:
        yield heads[best]
        heads[best] = next(sources[best], done)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2
