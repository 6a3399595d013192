WITH days AS (
  SELECT l_suppkey, l_shipdate::DATE AS day, round(max(l_extendedprice) * 100) AS price
  FROM lineitem
  WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_extendedprice)
  GROUP BY ALL
),
slid AS (
  SELECT l_suppkey, row_number() OVER (PARTITION BY l_suppkey ORDER BY day DESC) - 59 AS bars_after,
    list(day) OVER ahead AS times, list(price) OVER ahead AS prices
  FROM days
  WINDOW ahead AS (PARTITION BY l_suppkey ORDER BY day ROWS BETWEEN CURRENT ROW AND 58 FOLLOWING)
),
shapes AS (SELECT *, $shape FROM slid WHERE bars_after >= 0),
best AS (
  SELECT l_suppkey, q.times, q.prices, w.times AS hist_times, w.prices AS hist_prices,
    $similarity AS similarity
  FROM shapes q JOIN shapes w USING (l_suppkey)
  WHERE q.bars_after = 0 AND w.bars_after >= 59 AND q.span > 0 AND w.span > 0
  QUALIFY row_number() OVER (
    PARTITION BY l_suppkey ORDER BY round(similarity, 12) DESC, w.bars_after DESC
  ) = 1
)
SELECT l_suppkey::VARCHAR AS symb, s_name AS name, unnest(times) AS rt_date,
  unnest(prices) AS rt_price, unnest(hist_times) AS hist_date, unnest(hist_prices) AS hist_price,
  (SELECT max(times[59]) FROM shapes) AS version, similarity
FROM best LEFT JOIN supplier ON s_suppkey = l_suppkey
