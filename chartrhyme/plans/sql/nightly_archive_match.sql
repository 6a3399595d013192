-- A row looks at no later date, so the archive after the last load serves for all of them.
WITH traded AS (SELECT symb, bar_ts AS ts, price FROM resampled_bars WHERE grain = 'minute'),
archive AS (
  SELECT * FROM traded
  UNION ALL
  SELECT symb, ts, price FROM clean_bars ANTI JOIN traded USING (symb, ts)
),
slid AS (
  SELECT symb, min(ts) OVER behind AS start_ts, ts AS end_ts, list(price) OVER behind AS prices,
    row_number() OVER behind AS stored_bars
  FROM archive
  WINDOW behind AS (PARTITION BY symb ORDER BY ts ROWS BETWEEN 58 PRECEDING AND CURRENT ROW)
),
shaped AS (SELECT *, end_ts::DATE AS trade_date, $shape FROM slid),
loads AS (SELECT symb, ts::DATE AS trade_date, count(*) AS loaded_bars FROM traded GROUP BY ALL),
closing AS (
  SELECT * FROM loads JOIN shaped USING (symb, trade_date)
  QUALIFY row_number() OVER (PARTITION BY symb, trade_date ORDER BY end_ts DESC) = 1
),
best AS (
  SELECT symb, q.trade_date, w.start_ts, w.end_ts, $similarity AS similarity,
    count(*) OVER (PARTITION BY symb, q.trade_date) AS scored
  FROM closing q JOIN shaped w USING (symb)
  WHERE w.stored_bars >= 59 AND w.trade_date < q.trade_date AND w.end_ts < q.start_ts
    AND q.span > 0 AND w.span > 0
  QUALIFY row_number() OVER (
    PARTITION BY symb, q.trade_date ORDER BY round(similarity, 12) DESC, w.start_ts
  ) = 1
)
SELECT symb, trade_date, loaded_bars, stored_bars, coalesce(scored, 0) AS scored_windows,
  best.start_ts, best.end_ts, similarity
FROM closing LEFT JOIN best USING (symb, trade_date)
