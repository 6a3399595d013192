SELECT own.list_id, own.symb, w.symb AS match_symb, w.start_idx, w.start_ts, w.end_ts,
  $similarity AS similarity
FROM list_members own
JOIN list_members other ON other.list_id = own.list_id AND other.symb <> own.symb
JOIN bar_windows q ON q.symb = own.symb
JOIN bar_windows w ON w.symb = other.symb
WHERE q.bars_after = 0 AND w.bars_after >= 59 AND q.span > 0 AND w.span > 0
QUALIFY row_number() OVER (
  PARTITION BY own.list_id, own.symb ORDER BY round(similarity, 12) DESC, w.symb, w.start_idx
) = 1
