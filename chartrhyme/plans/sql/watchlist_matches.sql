SELECT list_id, symb, start_ts, end_ts, similarity,
  CASE WHEN similarity IS NOT NULL THEN row_number() OVER (
    PARTITION BY list_id ORDER BY round(similarity, 12) DESC NULLS LAST, symb
  )::INT END AS list_rank
FROM list_members LEFT JOIN best_match USING (symb)
