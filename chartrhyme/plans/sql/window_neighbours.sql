-- Each non-flat window's best earlier and best later window that shares no bar with it.
WITH pairs AS (
  SELECT symb, q.start_idx, w.start_idx AS match_idx, $similarity AS similarity
  FROM bar_windows q JOIN bar_windows w USING (symb)
  WHERE abs(q.start_idx - w.start_idx) >= 59 AND q.span > 0 AND w.span > 0
),
ranked AS (
  SELECT *, round(similarity * 1e12)::HUGEINT * 1000000000000 - match_idx AS merit FROM pairs
)
SELECT symb, start_idx, arg_max(match_idx, merit) AS match_idx,
  arg_max(similarity, merit) AS similarity
FROM ranked
GROUP BY symb, start_idx, ranked.match_idx < start_idx
