"""Find maximal repeats within one bucket of an enhanced suffix array.

A suffix array and its longest common prefix (LCP) array encode a tree of intervals, which a single
stack-based scan traverses bottom-up (Abouelhoda et al., 2004). An interval's common prefix cannot
be extended to the right; it is a maximal repeat if the bytes preceding its suffixes also differ.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for the byte before the start of a text. Treated as unequal to every byte and to itself.
DIVERSE = -1


class Segment(NamedTuple):
    """The suffixes that start between ``nearest`` and ``farthest`` bytes before an anchor.

    ``after`` is the text from the anchor onward. ``before`` is the preceding text, reversed, and is
    ``farthest + 1`` bytes long unless it reaches the start of the text. ``copies`` is the number
    of occurrences in the corpus, and ``digest`` is the key used to join results back to them.
    """

    after: bytes
    before: bytes
    nearest: int
    farthest: int
    copies: int = 1
    digest: bytes = b""


class Interval(NamedTuple):
    """An LCP interval: suffixes with rank in ``[first, stop)`` share a ``length``-byte prefix."""

    length: int
    first: int
    stop: int


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        if left.startswith(right[low:mid], low):
            low = mid
        else:
            high = mid - 1
    return low


def left_diverse_intervals(
    lcp: Sequence[int], preceding: Sequence[int], min_length: int
) -> Iterator[Interval]:
    """Yield the LCP intervals that are maximal repeats, children before their parents.

    ``lcp[i]`` is the common prefix length of the suffixes of rank i and i + 1, and
    ``preceding[i]`` is the byte before the suffix of rank i.
    """
    stack = [[0, 0, DIVERSE]]
    for rank, (prefix_length, byte) in enumerate(zip([*lcp, 0], preceding)):
        first = rank
        while prefix_length < stack[-1][0]:
            length, first, interval_byte = stack.pop()
            byte = byte if byte == interval_byte else DIVERSE
            if byte == DIVERSE and length >= min_length:
                yield Interval(length, first, rank + 1)
        if prefix_length > stack[-1][0]:
            stack.append([prefix_length, first, byte])
        elif byte != stack[-1][2]:
            stack[-1][2] = DIVERSE


def scan_bucket(
    segments: list[Segment], min_length: int
) -> Iterator[tuple[int, list[Segment], list[Interval]]]:
    """Yield each offset before the anchor that has repeats, with its sorted suffixes and repeats.

    Suffixes are sorted once by the text from the anchor onward, then partitioned by left context,
    which preserves that order. A group is scanned only at offsets where its preceding bytes
    diverge, since no interval can be left-diverse in between. A segment with multiple copies is
    listed twice.
    """
    sorted_segments = [
        segment for segment in sorted(segments) for _ in range(min(segment.copies, 2))
    ]
    lcp_cache: dict[tuple[bytes, bytes], int] = {}

    def get_lcp_after_anchor(left: Segment, right: Segment) -> int:
        if (pair := (left.after, right.after)) not in lcp_cache:
            lcp_cache[pair] = common_prefix_length(*pair)
        return lcp_cache[pair]

    pending = [sorted_segments]
    while pending:
        group = pending.pop()
        contexts = [segment.before for segment in group]
        offset = common_prefix_length(min(contexts), max(contexts))
        suffixes = [
            segment
            for segment in group
            if segment.nearest <= offset <= segment.farthest
        ]
        lcp = [
            offset + get_lcp_after_anchor(*neighbours)
            for neighbours in pairwise(suffixes)
        ]
        preceding = [
            s.before[offset] if offset < len(s.before) else DIVERSE for s in suffixes
        ]
        if repeats := list(left_diverse_intervals(lcp, preceding, min_length)):
            yield offset, suffixes, repeats
        segments_by_byte = defaultdict(list)
        for segment in group:
            if segment.farthest > offset:
                segments_by_byte[segment.before[offset]].append(segment)
        pending += [
            subgroup for subgroup in segments_by_byte.values() if len(subgroup) > 1
        ]


def split_at_pivot(
    segment: Segment, pivot_before: bytes, pivot_after: bytes, min_length: int
) -> Iterator[tuple[str | None, Segment]]:
    """Partition a segment's suffixes into sub-buckets by their first mismatch with a pivot.

    A repeat that includes a mismatch is shared only by suffixes that diverge at the same position
    with the same byte, so these get the same label. Any other repeat is contained in the pivot. To
    find those, the suffixes are also emitted truncated at the mismatch, with the label None.
    """
    after, before, nearest, farthest = segment[:4]
    left_lcp = common_prefix_length(before, pivot_before)
    right_lcp = common_prefix_length(after, pivot_after)
    if farthest > left_lcp:
        yield f"before {left_lcp} {before[left_lcp]}", segment._replace(
            nearest=max(nearest, left_lcp + 1)
        )
    farthest = min(farthest, left_lcp)
    before = before[: farthest + 1]
    if nearest <= farthest and right_lcp < len(after):
        yield f"after {right_lcp} {after[right_lcp]}", Segment(
            after, before, nearest, farthest
        )
    nearest = max(nearest, min_length - right_lcp)
    if nearest <= farthest:
        yield None, Segment(after[:right_lcp], before, nearest, farthest)


def split_by_offset(segment: Segment) -> Iterator[tuple[str, Segment]]:
    """Yield one segment per suffix. Suffixes at different offsets never share a repeat."""
    for offset in range(segment.nearest, segment.farthest + 1):
        yield f"at {offset}", Segment(
            segment.after, segment.before[: offset + 1], offset, offset
        )
