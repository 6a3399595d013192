"""Tests for keyed streaming state: fold correctness and partial aggregation."""

from datetime import timedelta
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartrhyme.functions.folds import active_spans, latest_minutes
from chartrhyme.sources.catalog import SCHEMAS
from chartrhyme.streaming import state
from tests.feeds import BASE_TIME
from tests.support import create_df

MICROS_PER_MINUTE = 60_000_000


def fold_batches(fold, batches):
    state_rows = []
    for batch in batches:
        state_rows = list(
            zip(
                *(
                    column.tolist()
                    for column in fold(*np.array([*state_rows, *batch]).T)
                )
            )
        )
    return state_rows


def batches_strategy(row_strategy):
    return st.lists(
        st.lists(row_strategy, min_size=1, max_size=20), min_size=1, max_size=5
    )


@given(
    batches_strategy(
        st.tuples(st.integers(0, 2), st.integers(-12, 12), st.integers(0, 5))
    )
)
def test_latest_minutes_are_independent_of_order_and_batching(batches):
    batches = [
        [
            (key, offset * MICROS_PER_MINUTE // 3, tick_id, 7 * tick_id)
            for key, offset, tick_id in batch
        ]
        for batch in batches
    ]
    closing_trades = {
        (t[0], t[1] // MICROS_PER_MINUTE): t
        for t in sorted(trade for batch in batches for trade in batch)
    }
    expected = [
        t
        for key in range(3)
        for t in [t for t in closing_trades.values() if t[0] == key][-4:]
    ]
    assert fold_batches(partial(latest_minutes, count=4), batches) == expected


@given(batches_strategy(st.tuples(st.integers(0, 2), st.integers(0, 60))))
def test_gaps_between_spans_are_independent_of_order_and_batching(batches):
    arrivals = sorted(arrival for batch in batches for arrival in batch)
    expected = [
        (*a, b[1]) for a, b in pairwise(arrivals) if a[0] == b[0] and b[1] - a[1] > 5
    ]
    span_batches = [[(key, ts, ts) for key, ts in batch] for batch in batches]
    spans = fold_batches(partial(active_spans, max_pause=5), span_batches)
    assert [(a[0], a[2], b[1]) for a, b in pairwise(spans) if a[0] == b[0]] == expected


def test_task_emits_one_partial_aggregate_for_hot_key():
    tick_ids = np.arange(30_000)
    trades_pdf = pd.DataFrame(
        {"symb": "HOT", "at": tick_ids * 10**6, "tick_id": tick_ids, "price": 1.0}
    )
    trades_pdf.loc[7, "symb"] = ""
    processor = state._FoldProcessor(
        ["symb"], list(trades_pdf)[1:], partial(latest_minutes, count=59)
    )
    (aggregated_pdf,) = processor.condense(trades_pdf[start::3] for start in range(3))
    assert aggregated_pdf["symb"].value_counts().to_dict() == {"HOT": 59, "": 1}


def send_trades(spark, inbox, *trades):
    timestamps = [BASE_TIME + timedelta(minutes=minute) for _, _, minute, _ in trades]
    rows = [
        (i, symb, ts, ts, float(price), 1)
        for (i, symb, _, price), ts in zip(trades, timestamps)
    ]
    inbox.put(create_df(spark, SCHEMAS["ticks"], rows))
