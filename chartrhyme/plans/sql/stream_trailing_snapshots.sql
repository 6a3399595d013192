WITH held AS (
  SELECT * FROM resampled_bars WHERE grain = 'minute'
  QUALIFY row_number() OVER (PARTITION BY symb ORDER BY bar_ts DESC) <= 59
)
SELECT symb, (row_number() OVER (PARTITION BY symb ORDER BY bar_ts) - 1)::INT AS pos, bar_ts, price,
  count(*) OVER (PARTITION BY symb) = 59 AS is_complete
FROM held
