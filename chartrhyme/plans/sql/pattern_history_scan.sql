WITH best AS (
  SELECT pattern_id, symb, start_ts, end_ts, $similarity AS similarity
  FROM usable_patterns q JOIN bar_windows w ON q.span > 0 AND w.span > 0
  QUALIFY row_number() OVER (
    PARTITION BY pattern_id, symb ORDER BY round(similarity, 12) DESC, start_idx
  ) = 1
)
SELECT pattern_id,
  row_number() OVER (PARTITION BY pattern_id ORDER BY round(similarity, 12) DESC, symb)::INT
    AS match_rank,
  symb, start_ts, end_ts, similarity
FROM best
QUALIFY match_rank <= 20
