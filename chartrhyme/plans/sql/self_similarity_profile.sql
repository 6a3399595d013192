SELECT symb, start_idx, start_ts, match_idx, similarity
FROM window_neighbours JOIN bar_windows USING (symb, start_idx)
QUALIFY row_number() OVER (
  PARTITION BY symb, start_idx ORDER BY round(similarity, 12) DESC, match_idx
) = 1
