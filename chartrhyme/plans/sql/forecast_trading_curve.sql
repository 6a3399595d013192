WITH accounts AS (
  SELECT symb, ts, round(similarity, 12) >= 0.8 AND forecast_growth > 1 AS is_bought,
    product(if(is_bought, actual_growth, 1)) OVER so_far AS equity,
    product(actual_growth) OVER so_far AS hold_equity
  FROM walk_forward_backtest
  WINDOW so_far AS (PARTITION BY symb ORDER BY ts)
)
SELECT symb, ts, is_bought, equity,
  equity / greatest(1, max(equity) OVER (PARTITION BY symb ORDER BY ts)) AS peak_ratio, hold_equity
FROM accounts
