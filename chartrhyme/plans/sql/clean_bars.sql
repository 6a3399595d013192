WITH latest AS (
  SELECT symb, ts, price, volume FROM minute_bars
  WHERE symb IS NOT NULL AND ts IS NOT NULL AND price > 0 AND isfinite(price)
  QUALIFY row_number() OVER (PARTITION BY symb, ts ORDER BY bar_id DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY symb ORDER BY ts) - 1 AS idx,
  count(*) OVER (PARTITION BY symb) AS bar_count
FROM latest
