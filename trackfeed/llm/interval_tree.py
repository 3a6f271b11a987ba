"""Find maximal repeats using the longest common prefix (LCP) interval tree of a suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

Interval = tuple[int, int, int]


def common_prefix_lengths(strings: Sequence[bytes]) -> list[int]:
    """Return the LCP length in bytes of each pair of adjacent strings."""
    lengths = []
    for left, right in pairwise(strings):
        size = min(len(left), len(right))
        diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
        lengths.append(size - (diff_bits.bit_length() + 7) // 8)
    return lengths


def prefix_intervals(lcp: Sequence[int]) -> Iterator[Interval]:
    """Yield the internal nodes of the interval tree for the ``lcp`` array of sorted strings.

    A node (length, start, end) covers exactly the strings start to end - 1, whose longest common
    prefix has that length. Nodes are yielded in post-order, children before their parents.
    """
    stack: list[tuple[int, int]] = []
    for rank, length in enumerate([*lcp, -1]):
        start = rank
        while stack and stack[-1][0] > length:
            node_length, start = stack.pop()
            yield node_length, start, rank + 1
        if not stack or stack[-1][0] < length:
            stack.append((length, start))


def maximal_intervals(
    lcp: Sequence[int], preceding_bytes: Sequence[bytes], min_length: int
) -> list[Interval]:
    """Return the intervals whose prefix is also left-maximal and at least ``min_length`` long.

    ``preceding_bytes`` holds the byte before each suffix. An empty value marks the start of a text
    and is treated as different from every other value, including another empty one.
    """
    change_counts = list(
        accumulate((a != b or not a for a, b in pairwise(preceding_bytes)), initial=0)
    )
    return [
        (length, start, end)
        for length, start, end in prefix_intervals(lcp)
        if length >= min_length and change_counts[end - 1] > change_counts[start]
    ]
