SELECT * EXCLUDE (rt_size, outcome_ts) FROM backtest_trials WHERE rt_size = 59
