SELECT symb, w.start_idx, w.start_ts, w.end_ts, $similarity AS similarity,
  count(*) OVER (PARTITION BY symb) AS scored_windows
FROM tick_windows q JOIN tick_windows w USING (symb)
WHERE q.ticks_after = 0 AND w.ticks_after >= 59 AND q.span > 0 AND w.span > 0
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, w.start_idx) = 1
