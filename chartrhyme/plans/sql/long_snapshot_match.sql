WITH marked AS (
  SELECT *, ts > max(ts) OVER (PARTITION BY symb) - INTERVAL 60 MINUTE AS is_live FROM clean_ticks
),
points AS (
  SELECT *, row_number() OVER (PARTITION BY symb, is_live ORDER BY ts, tick_id) - 1 AS idx
  FROM marked
),
live AS (
  SELECT symb, idx, count(*) OVER own AS rt_size, min(price) OVER own AS lo,
    floor((price - lo) / nullif(max(price) OVER own - lo, 0) * 1e6)::BIGINT AS x
  FROM points WHERE is_live
  WINDOW own AS (PARTITION BY symb)
),
paired AS (
  SELECT symb, rt_size, p.idx - live.idx AS start_idx, ts, price, x
  FROM points p JOIN live USING (symb)
  WHERE NOT is_live AND x IS NOT NULL
),
windows AS (
  SELECT symb, start_idx, min(price) AS lo, max(price) - min(price) AS span
  FROM paired GROUP BY symb, start_idx, rt_size
  HAVING count(*) = rt_size AND span > 0
),
stepped AS (
  SELECT *, floor((price - lo) / span * 1e6)::BIGINT AS y
  FROM paired JOIN windows USING (symb, start_idx)
),
scored AS (
  SELECT symb, rt_size, start_idx, min(ts) AS start_ts, max(ts) AS end_ts,
    (rt_size * sum(x * y) - sum(x) * sum(y)) / sqrt(rt_size * sum(x * x) - sum(x) * sum(x))
      / sqrt(rt_size * sum(y * y) - sum(y) * sum(y)) AS similarity
  FROM stepped GROUP BY symb, rt_size, start_idx
)
SELECT *, count(*) OVER (PARTITION BY symb) AS scored_windows FROM scored
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, start_idx) = 1
