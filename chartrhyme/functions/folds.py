"""Trade stream aggregates that can be merged in any order, for `streaming.state.KeyedState`.

Each function takes and returns equal-length arrays. The first holds each row's 0-based key index.
"""

import numpy as np

MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000


def latest_minutes(
    keys: np.ndarray,
    micros: np.ndarray,
    tick_ids: np.ndarray,
    prices: np.ndarray,
    *,
    count: int,
) -> list[np.ndarray]:
    """Return the last trade per minute for each key's latest `count` minutes with trades."""
    order = np.lexsort((tick_ids, micros, keys))
    is_boundary = (np.diff(keys[order]) != 0) | (
        np.diff(micros[order] // _MICROS_PER_MINUTE) != 0
    )
    close_idx = order[np.append(is_boundary, True)]
    close_keys = keys[close_idx]
    is_recent = (
        np.searchsorted(close_keys, close_keys, "right") - np.arange(len(close_keys))
        <= count
    )
    return [column[close_idx[is_recent]] for column in (keys, micros, tick_ids, prices)]


def active_spans(
    keys: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, *, max_pause: int
) -> list[np.ndarray]:
    """Merge each key's intraday intervals where the gap between them is at most `max_pause`.

    `firsts` and `lasts` are microseconds since midnight; `max_pause` is also in microseconds.
    """
    order = np.lexsort((firsts, keys))
    keys = keys[order]
    firsts = firsts[order]
    lasts = lasts[order]
    running_end = (
        np.maximum.accumulate(keys * MICROS_PER_DAY + lasts) - keys * MICROS_PER_DAY
    )
    is_boundary = (np.diff(keys) != 0) | (firsts[1:] - running_end[:-1] > max_pause)
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    return [keys[is_start], firsts[is_start], running_end[is_end]]
