WITH slid AS (
  SELECT symb, bar_idx AS start_idx, list(label) OVER ahead AS labels,
    list(price) OVER ahead AS prices,
    lead(price, 59) OVER (PARTITION BY symb ORDER BY bar_idx) AS next_price
  FROM history_load
  WINDOW ahead AS (PARTITION BY symb ORDER BY bar_idx ROWS BETWEEN CURRENT ROW AND 58 FOLLOWING)
)
SELECT *, $shape FROM slid WHERE len(prices) = 59
