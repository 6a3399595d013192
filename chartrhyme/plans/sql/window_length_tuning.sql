WITH shared AS (
  SELECT *, abs(forecast_growth - actual_growth) AS miss FROM backtest_trials
  QUALIFY count(*) OVER (PARTITION BY symb, ts) = 3
)
SELECT symb, rt_size,
  count(*) FILTER (outcome_ts < '2024-03-18') AS train_trials,
  avg(miss) FILTER (outcome_ts < '2024-03-18') AS train_error,
  count(*) FILTER (ts >= '2024-03-18') AS test_trials,
  avg(miss) FILTER (ts >= '2024-03-18') AS test_error
FROM shared
GROUP BY symb, rt_size
HAVING train_trials > 0
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(train_error, 12), rt_size) = 1
