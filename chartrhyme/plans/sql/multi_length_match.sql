SELECT symb, rt_size, w.start_idx, w.start_ts, w.end_ts, $similarity AS similarity
FROM sized_windows q JOIN sized_windows w USING (symb, rt_size)
WHERE q.bars_after = 0 AND w.bars_after >= rt_size AND q.span > 0 AND w.span > 0
QUALIFY row_number() OVER (
  PARTITION BY symb, rt_size ORDER BY round(similarity, 12) DESC, w.start_idx
) = 1
