WITH points AS (
  SELECT symb, ts, tick_id, price FROM clean_ticks
  UNION ALL
  SELECT symb, ts, NULL, price FROM clean_bars
), minutes AS (
  SELECT symb, date_trunc('minute', ts) AS bar_ts, price, tick_id IS NULL AS is_archived FROM points
  QUALIFY row_number() OVER (PARTITION BY symb, bar_ts ORDER BY ts DESC, tick_id DESC NULLS LAST) = 1
), held AS (
  SELECT * FROM minutes QUALIFY row_number() OVER (PARTITION BY symb ORDER BY bar_ts DESC) <= 59
)
SELECT symb, (row_number() OVER (PARTITION BY symb ORDER BY bar_ts) - 1)::INT AS pos, bar_ts, price,
  count(*) OVER (PARTITION BY symb) = 59 AS is_complete, is_archived
FROM held
