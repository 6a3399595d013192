WITH coarse AS (
  SELECT symb, grain_minutes, time_bucket(to_minutes(grain_minutes), ts) AS start_ts,
    arg_max(price, ts) AS price
  FROM (SELECT *, unnest([3, 5, 10]) AS grain_minutes FROM clean_bars)
  GROUP BY ALL
),
slid AS (
  SELECT *, row_number() OVER in_order - 1 AS start_idx,
    count(*) OVER (PARTITION BY symb, grain_minutes) - start_idx - 59 AS bars_after,
    lead(start_ts, 58) OVER in_order AS end_ts,
    list(price) OVER (in_order ROWS BETWEEN CURRENT ROW AND 58 FOLLOWING) AS prices
  FROM coarse
  WINDOW in_order AS (PARTITION BY symb, grain_minutes ORDER BY start_ts)
),
shapes AS (SELECT *, $shape FROM slid WHERE bars_after >= 0)
SELECT symb, grain_minutes, w.start_idx, w.start_ts, w.end_ts, $similarity AS similarity
FROM shapes q JOIN shapes w USING (symb, grain_minutes)
WHERE q.bars_after = 0 AND w.bars_after >= 59 AND q.span > 0 AND w.span > 0
QUALIFY row_number() OVER (
  PARTITION BY symb, grain_minutes ORDER BY round(similarity, 12) DESC, w.start_idx
) = 1
