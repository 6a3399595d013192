-- The windows of each of the compared lengths.
WITH slid AS (
  SELECT symb, idx AS start_idx, bar_count, list(ts) OVER ahead AS all_times,
    list(price) OVER ahead AS all_prices
  FROM clean_bars
  WINDOW ahead AS (PARTITION BY symb ORDER BY idx ROWS BETWEEN CURRENT ROW AND 129 FOLLOWING)
),
sized AS (
  SELECT symb, rt_size, start_idx, bar_count - start_idx - rt_size AS bars_after,
    all_times[1] AS start_ts, all_times[rt_size] AS end_ts, all_times[rt_size + 10] AS outcome_ts,
    all_prices[:rt_size] AS prices, all_prices[rt_size + 10] / all_prices[rt_size] AS growth
  FROM (SELECT *, unnest([20, 59, 120]) AS rt_size FROM slid)
)
SELECT *, $shape FROM sized WHERE bars_after >= 0
