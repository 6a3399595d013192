"""Task-local repeat detection: segment bytes by minimizer and scan a bucket's suffix array."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np

# Sentinel for a group of suffixes whose preceding bytes differ, or where one starts its document.
MIXED_LEFT_EXTENSION = -1
ID_DIGITS = 32

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
_PERIODIC_STRIDE = 256


class Segment(NamedTuple):
    """A byte string that occurs `copies` times after the byte `before` (empty at a text's start).

    Only a `periodic` segment can contain the same window twice.
    """

    segment_id: bytes
    before: bytes
    text: bytes
    periodic: bool
    copies: int


class LcpInterval(NamedTuple):
    """A suffix array range [`first`, `end`) whose longest common prefix (LCP) is `length` bytes."""

    length: int
    first: int
    end: int
    is_left_diverse: bool


class RepeatCoverage(NamedTuple):
    """A segment's repeated spans and the start offsets (`heads`) of its maximal repeats."""

    segment_id: bytes
    starts: list[int]
    ends: list[int]
    heads: list[int]


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values in a logarithmic number of passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width = current_width + step
    return values


def _combine_hashes(head: np.ndarray, tail: np.ndarray, step: int) -> np.ndarray:
    return head * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + tail


def cut_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Split texts into runs of windows that share an anchor (minimizer, or lowest-hash substring).

    The anchor depends only on a window's bytes, so equal windows always have equal anchors.
    Returns arrays of each segment's text index, start offset in that text, size, anchor and
    `periodic` flag.
    """
    breakpoints = np.union1d(bounds, bounds - window + 1)
    results = [(np.empty(0, np.int64),) * 4 + (np.empty(0, bool),)]
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        block = data[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        hashes = _sliding_reduce(
            block * np.uint64(_HASH_BASE), anchor_bytes, _combine_hashes
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(
            sort_keys, window - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
        )

        is_break = np.zeros(len(minimizers), bool)
        is_break[
            breakpoints[
                slice(*np.searchsorted(breakpoints, [offset, offset + len(minimizers)]))
            ]
            - offset
        ] = True
        run_starts = np.flatnonzero(
            is_break | np.append(True, minimizers[1:] != minimizers[:-1])
        )
        anchors = hashes[minimizers[run_starts] & _POSITION_MASK].view(np.int64)
        # In periodic text, consecutive runs share an anchor; merge them within each stride.
        is_new_segment = (np.diff(anchors) != 0) | (
            np.diff(run_starts // _PERIODIC_STRIDE) != 0
        )
        first_runs = np.flatnonzero(
            is_break[run_starts] | np.append(True, is_new_segment)
        )

        starts, sizes = (
            offset + run_starts[first_runs],
            np.diff(run_starts[first_runs], append=len(minimizers)) + window - 1,
        )
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        is_periodic = np.diff(first_runs, append=len(run_starts)) > 1
        columns = (
            text_indices,
            starts - bounds[text_indices],
            sizes,
            anchors[first_runs],
            is_periodic,
        )
        results.append(
            [column[starts + sizes <= bounds[text_indices + 1]] for column in columns]
        )
    return [np.concatenate(column) for column in zip(*results)]


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (difference.bit_length() + 7) // 8


def suffix_array(segments: Sequence[Segment], window: int | None) -> list[tuple]:
    """Return sorted suffixes of at least `window` bytes, or sorted whole segments if it is None.

    Each entry is a tuple of (bytes, left extension, copy count, segment index, offset).
    """
    suffixes = []
    for segment_index, (_, before, text, _, copies) in enumerate(segments):
        left_extensions = [
            before[0] if before else MIXED_LEFT_EXTENSION,
            *(text[: len(text) - window] if window else b""),
        ]
        suffixes += [
            (text[offset:], left, copies, segment_index, offset)
            for offset, left in enumerate(left_extensions)
        ]
    suffixes.sort(key=lambda suffix: suffix[0])
    return suffixes


def lcp_intervals(suffixes: Sequence[tuple], window: int) -> Iterator[LcpInterval]:
    """Yield the LCP intervals with a common prefix of at least `window` bytes, in post-order.

    A single pass over the LCP array keeps the open intervals on a stack, each with the byte that
    precedes all its suffixes (Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with
    Enhanced Suffix Arrays", 2004). An interval without such a byte is a maximal repeat.
    """
    adjacent_pairs = pairwise(suffix[0] for suffix in suffixes)
    lcp_array = [
        common_prefix(a, b) if b.startswith(a[:window]) else 0
        for a, b in adjacent_pairs
    ] + [0]
    stack = [(0, 0, MIXED_LEFT_EXTENSION)]
    for rank, ((text, left, copies, _, _), next_lcp) in enumerate(
        zip(suffixes, lcp_array)
    ):
        if copies > 1 and len(text) > stack[-1][0]:
            stack.append((len(text), rank, left))
        first = rank
        while stack[-1][0] >= max(next_lcp, 1):
            length, first, previous_left = stack.pop()
            left = left if left == previous_left else MIXED_LEFT_EXTENSION
            if length > next_lcp:
                yield LcpInterval(length, first, rank + 1, left == MIXED_LEFT_EXTENSION)
        if next_lcp:
            stack.append((next_lcp, first, left))


def scan_bucket(segments: Sequence[Segment], window: int) -> Iterator[RepeatCoverage]:
    """Yield all repeat occurrences in a bucket, merged into one `RepeatCoverage` per segment.

    A maximal repeat starts where an interval is left-diverse; those occurrences are the `heads`.
    A repeat that started in another bucket continues in the intervals that contain the first suffix
    of a segment.
    """
    # With a single non-periodic segment, suffixes after the first add no information.
    is_single_aperiodic = len(segments) == 1 and not segments[0].periodic
    suffixes = suffix_array(segments, None if is_single_aperiodic else window)
    segment_start_counts = [0, *accumulate(suffix[-1] == 0 for suffix in suffixes)]
    lengths: dict[int, int] = {}
    head_ranks: set[int] = set()
    for length, first, end, is_left_diverse in lcp_intervals(suffixes, window):
        if is_left_diverse:
            head_ranks.update(range(first, end))
        if is_left_diverse or segment_start_counts[end] > segment_start_counts[first]:
            for rank in range(first, end):
                lengths.setdefault(rank, length)
    occurrences = sorted((*suffixes[rank][-2:], rank) for rank in lengths)
    for segment_index, segment_occurrences in groupby(occurrences, itemgetter(0)):
        coverage = RepeatCoverage(segments[segment_index].segment_id, [], [], [])
        for _, offset, rank in segment_occurrences:
            if coverage.ends and offset <= coverage.ends[-1]:
                coverage.ends[-1] = max(coverage.ends[-1], offset + lengths[rank])
            else:
                coverage.starts.append(offset)
                coverage.ends.append(offset + lengths[rank])
            if rank in head_ranks:
                coverage.heads.append(offset)
        yield coverage


def scan_heads(
    segments: Sequence[Segment], window: int
) -> Iterator[tuple[bytes, str, int]]:
    """Yield (segment id, repeat id, length) for each maximal repeat that is a segment's prefix."""
    suffixes = suffix_array(segments, None)
    for length, first, end, is_left_diverse in lcp_intervals(suffixes, window):
        if is_left_diverse:
            repeat_id = hashlib.sha256(suffixes[first][0][:length]).hexdigest()[
                :ID_DIGITS
            ]
            for *_, segment_index, _ in suffixes[first:end]:
                yield segments[segment_index].segment_id, repeat_id, length
