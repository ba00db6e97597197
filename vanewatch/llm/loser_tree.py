"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Key = TypeVar("Key")


def merge_sorted_runs(runs: Sequence[Iterable[Key]]) -> Iterator[tuple[Key, int]]:
    """Merge sorted runs, yielding `(key, run_index)` in key order. Ties are broken by run index.

    Each internal node stores the loser of its comparison, so replacing the winner takes one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def next_entry(run_idx: int) -> tuple:
        """Return the run's next `(exhausted, key, run_idx)`. Exhausted runs sort last."""
        for key in iterators[run_idx]:
            return False, key, run_idx
        return True, None, run_idx

    winners = [None] * n_runs + [next_entry(run_idx) for run_idx in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, key, run_idx = winners[1] if n_runs else (True, None, 0)
    while not exhausted:
        yield key, run_idx
        winner = next_entry(run_idx)
        node = run_idx + n_runs
        while node := node // 2:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
        exhausted, key, run_idx = winner
