SELECT symb, (generate_subscripts(times, 1) - 1)::INT AS pos, unnest(times) AS ts,
  unnest(prices) AS price, unnest(steps) / if(span > 0, 1e6, NULL) AS scaled,
  start_idx AS history_bars
FROM bar_windows
WHERE bars_after = 0
