WITH slid AS (
  SELECT symb, row_number() OVER (PARTITION BY symb ORDER BY ts, tick_id) - 1 AS start_idx,
    count(*) OVER (PARTITION BY symb) - start_idx - 59 AS ticks_after, tick_id AS start_tick_id,
    ts AS start_ts, max(ts) OVER ahead AS end_ts, list(price) OVER ahead AS prices
  FROM clean_ticks
  WINDOW ahead AS (PARTITION BY symb ORDER BY ts, tick_id ROWS BETWEEN CURRENT ROW AND 58 FOLLOWING)
)
SELECT *, $shape FROM slid WHERE ticks_after >= 0
