WITH held AS (
  SELECT symb, list(bar_ts ORDER BY pos) AS times, list(price ORDER BY pos) AS prices
  FROM stream_trailing_snapshots
  WHERE is_complete
  GROUP BY symb
),
q AS (SELECT *, max(times[59]) OVER () AS version, $shape FROM held),
best AS (
  SELECT symb, q.times, q.prices, w.times AS hist_times, w.prices AS hist_prices, version,
    $similarity AS similarity
  FROM q JOIN bar_windows w USING (symb)
  WHERE q.span > 0 AND w.span > 0
  QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, start_idx) = 1
)
SELECT symb, name, unnest(times) AS rt_date, unnest(prices) AS rt_price,
  unnest(hist_times) AS hist_date, unnest(hist_prices) AS hist_price, version, similarity
FROM best LEFT JOIN symbol_names_load USING (symb)
