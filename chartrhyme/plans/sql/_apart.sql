-- Up to five rows of `candidates` per symbol, each the best that overlaps none chosen before.
chosen(symb, starts) AS (
  SELECT DISTINCT symb, []::BIGINT[] FROM candidates
  UNION ALL
  SELECT symb, list_append(starts, first(start_idx ORDER BY round(similarity, 12) DESC, start_idx))
  FROM chosen JOIN candidates USING (symb)
  WHERE len(starts) < 5 AND len(list_filter(starts, lambda s: abs(s - start_idx) < 59)) = 0
  GROUP BY symb, starts
),
picks AS (
  SELECT candidates.*, len(starts)::INT AS match_rank
  FROM chosen JOIN candidates ON chosen.symb = candidates.symb AND start_idx = starts[-1]
)
