-- `bars_after` counts the bars that follow a window, so it is 0 for a symbol's snapshot.
WITH slid AS (
  SELECT symb, idx AS start_idx, bar_count - idx - 59 AS bars_after, list(ts) OVER ahead AS times,
    list(price) OVER ahead AS prices, list(coalesce(volume, 0)::DOUBLE) OVER ahead AS volumes
  FROM clean_bars
  WINDOW ahead AS (PARTITION BY symb ORDER BY idx ROWS BETWEEN CURRENT ROW AND 58 FOLLOWING)
)
SELECT *, times[1] AS start_ts, times[59] AS end_ts, $shape FROM slid WHERE bars_after >= 0
