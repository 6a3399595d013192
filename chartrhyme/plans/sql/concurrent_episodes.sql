WITH pairs AS (
  SELECT DISTINCT x.symb AS symb_a, y.symb AS symb_b
  FROM list_members x JOIN list_members y USING (list_id)
  WHERE x.symb < y.symb
)
SELECT symb_a, a.first_idx AS first_idx_a, symb_b, b.first_idx AS first_idx_b,
  greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end,
  least(a.peak_similarity, b.peak_similarity) AS joint_similarity
FROM pairs JOIN similar_episodes a ON a.symb = symb_a JOIN similar_episodes b ON b.symb = symb_b
WHERE overlap_start <= overlap_end
