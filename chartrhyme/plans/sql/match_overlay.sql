SELECT symb, (generate_subscripts(q.times, 1) - 1)::INT AS pos, unnest(q.times) AS rt_ts,
  unnest(q.prices) AS rt_price, unnest(q.steps) / 1e6 AS rt_scaled, unnest(w.times) AS hist_ts,
  unnest(w.prices) AS hist_price, unnest(w.steps) / 1e6 AS hist_scaled,
  q.lo + unnest(w.steps) / 1e6 * q.span AS rebased_price
FROM best_match JOIN bar_windows w USING (symb, start_idx) JOIN bar_windows q USING (symb)
WHERE q.bars_after = 0
