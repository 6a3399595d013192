"""Compare scorecard subtotals with independently computed aggregations."""

from itertools import combinations

import pytest

from chartrhyme.operators.forecast import SCORECARD_DIMENSIONS, calibration, scorecard
from chartrhyme.plans.forecasting import walk_forward_backtest
from chartrhyme.sources.scratch import materialize
from tests.support import assert_same_table, get_executed_operators


@pytest.fixture(scope="module")
def trials(spark, market):
    return materialize(walk_forward_backtest(spark, market))


def test_all_grouping_levels_use_one_scan_and_one_expand(trials):
    operators = [line.split()[0] for line in get_executed_operators(scorecard(trials))]
    assert operators.count("FileScan") == operators.count("Expand") == 1


def test_each_level_counts_all_trials_and_bands_match_calibration(trials):
    scorecard_df = materialize(scorecard(trials))
    totals = dict(scorecard_df.groupBy("total_level").sum("trial_count").collect())
    assert totals == dict.fromkeys(range(8), trials.count())
    bands = calibration(trials).toArrow()
    assert_same_table(
        scorecard_df.filter("total_level = 6").select(bands.column_names).toArrow(),
        bands,
    )


def test_selected_levels_match_filtered_cube(trials):
    actual = scorecard(trials, levels=[*combinations(SCORECARD_DIMENSIONS, 2), ()])
    expected = scorecard(trials).filter("total_level IN (1, 2, 4, 7)")
    assert_same_table(actual.toArrow(), expected.toArrow())
