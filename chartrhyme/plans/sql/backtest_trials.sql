SELECT symb, rt_size, q.end_ts AS ts, w.start_ts, $similarity AS similarity,
  w.growth AS forecast_growth, q.growth AS actual_growth, q.outcome_ts
FROM sized_windows q JOIN sized_windows w USING (symb, rt_size)
WHERE (q.start_idx + rt_size - 1) % 10 = 0 AND q.bars_after >= 10 AND q.span > 0 AND w.span > 0
  AND w.start_idx >= q.start_idx - 629 AND w.start_idx + rt_size + 10 <= q.start_idx
QUALIFY row_number() OVER (
  PARTITION BY symb, rt_size, ts ORDER BY round(similarity, 12) DESC, w.start_idx
) = 1
