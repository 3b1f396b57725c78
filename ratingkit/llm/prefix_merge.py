"""Front-coded runs of sorted strings, and a merge that never re-compares known prefixes.

A sorted run stores each string as the length of the prefix it shares with the
one before and the bytes after it.  The merge keeps its runs in a loser tree in
which every waiting string knows the prefix it shares with the last output: of
two strings the one sharing more comes first, and only on a tie are bytes
compared, from that length on.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share at least ``known`` bytes."""
    end, step = min(len(a), len(b)), 16
    while known < end and a[known:known + step] == b[known:known + step]:
        known = min(known + step, end)
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(strings: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """``(shared prefix length, rest)`` of each string of a sorted list."""
    before = b""
    for text in strings:
        shared = common_prefix(before, text)
        yield shared, text[shared:]
        before = text


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs into ``(run, prefix shared with the previous output, string)``."""
    count = len(runs)
    readers = [iter(run) for run in runs]
    shared = [0] * count
    current: list[bytes | None] = [b""] * count

    def advance(run: int) -> None:
        step = next(readers[run], None)
        if step is None:
            current[run] = None
        else:
            shared[run], rest = step
            current[run] = current[run][:shared[run]] + rest

    def beats(a: int, b: int) -> bool:
        """Whether run a's string comes first; the loser then knows the prefix it shares with the winner."""
        if current[b] is None or current[a] is None:
            return current[b] is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        first, second = current[a], current[b]
        length = common_prefix(first, second, shared[a])
        wins = first[length:length + 1] <= second[length:length + 1]
        shared[b if wins else a] = length
        return wins

    for run in range(count):
        advance(run)
    losers = [-1] * count
    winner = -1
    for run in range(count):  # enter the runs one by one; a string waits where it meets no opponent
        node, champion = (run + count) // 2, run
        while node and champion >= 0:
            if losers[node] < 0:
                losers[node], champion = champion, -1
            elif not beats(champion, losers[node]):
                losers[node], champion = champion, losers[node]
            node //= 2
        if champion >= 0:
            winner = champion
    while winner >= 0 and current[winner] is not None:
        yield winner, shared[winner], current[winner]
        advance(winner)
        node = (winner + count) // 2
        while node:
            if not beats(winner, losers[node]):
                losers[node], winner = winner, losers[node]
            node //= 2
