SELECT symb, w.start_idx, w.start_ts, w.end_ts, $similarity AS similarity
FROM bar_windows q JOIN bar_windows w USING (symb)
WHERE q.bars_after = 0 AND w.bars_after >= 59
