"""Front coding and k-way merging of sorted byte strings, using longest common prefixes (LCP) to skip comparisons."""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

# An entry in a sorted run: (LCP length with the previous string, string, payload).
MergeEntry = tuple[int, bytes, Any]

_EXHAUSTED: MergeEntry = (-1, b"", None)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming the first ``known`` bytes already match."""
    end = min(len(a), len(b))
    if known == end or a[known] != b[known]:
        return known
    diff_bits = int.from_bytes(a[known:end], "big") ^ int.from_bytes(
        b[known:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8


def common_prefix_lengths(strings: Sequence[bytes]) -> list[int]:
    """Return the LCP length of each string with the previous one."""
    return list(map(common_prefix, [b"", *strings], strings))


def front_encode(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode each string as its LCP length with the previous string and the remaining suffix."""
    lcps = common_prefix_lengths(strings)
    return lcps, [string[lcp:] for string, lcp in zip(strings, lcps)]


def front_decode(
    lcps: Iterable[int], suffixes: Iterable[bytes], payloads: Iterable[Any]
) -> Iterator[MergeEntry]:
    """Lazily decode the output of :func:`front_encode`."""
    string = b""
    for lcp, suffix, payload in zip(lcps, suffixes, payloads):
        string = string[:lcp] + suffix
        yield lcp, string, payload


def merge_runs(runs: Sequence[Iterator[MergeEntry]]) -> Iterator[MergeEntry]:
    """Merge sorted runs using an LCP-aware loser tree.

    Each internal node stores the run that lost there, and ``lcps`` stores the LCP length between that
    run's head and the head it lost to. Both candidates at a node are therefore always measured against
    the same smaller string. The one with the longer LCP wins without a string comparison, and ties are
    resolved by comparing the bytes after the known prefix.
    """
    num_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    lcps = [head[0] for head in heads]

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        if lcps[a] != lcps[b] or lcps[a] < 0:
            return (a, b) if lcps[a] > lcps[b] else (b, a)
        lcp = common_prefix(heads[a][1], heads[b][1], lcps[a])
        if heads[b][1][lcp : lcp + 1] < heads[a][1][lcp : lcp + 1]:
            a, b = b, a
        lcps[b] = lcp
        return a, b

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if runs else None
    while runs and lcps[winner] >= 0:
        yield lcps[winner], *heads[winner][1:]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        lcps[winner] = heads[winner][0]
        node = winner + num_runs
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])
