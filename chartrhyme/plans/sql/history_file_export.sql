WITH kept AS (
  SELECT symb, strftime(ts, '%Y%m%d%H%M') AS label, arg_max(price, ts) AS price
  FROM clean_bars
  GROUP BY symb, label
  QUALIFY row_number() OVER (PARTITION BY symb ORDER BY label DESC) <= 629
)
SELECT *, row_number() OVER (PARTITION BY symb ORDER BY label) - 1 AS bar_idx FROM kept
