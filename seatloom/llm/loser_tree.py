"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from collections.abc import Iterable, Iterator


def merge_runs[Item](runs: Iterable[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted `runs` into one sorted stream, breaking ties in favour of the earlier run. Items must not be None.

    Only one item per run is buffered. Each internal node stores the run that lost the comparison there, so advancing
    the winning run takes one comparison per tree level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(iterators)
    if not n_runs:
        return

    def precedes(run_a: int, run_b: int) -> bool:
        head_a, head_b = heads[run_a], heads[run_b]
        return head_a is not None and (
            head_b is None
            or (not head_b < head_a if run_a < run_b else head_a < head_b)
        )

    # Node i compares the winners of nodes 2i and 2i + 1. The leaf for run r is at index n_runs + r.
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), n_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
