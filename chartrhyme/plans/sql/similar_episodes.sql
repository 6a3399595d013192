WITH qualifying AS (
  SELECT *, start_idx - row_number() OVER (PARTITION BY symb ORDER BY start_idx) AS episode
  FROM similarity_profile
  WHERE round(similarity, 12) >= 0.8
)
SELECT symb, min(start_idx) AS first_idx, count(*) AS window_count, min(start_ts) AS start_ts,
  max(end_ts) AS end_ts,
  first(start_idx ORDER BY round(similarity, 12) DESC, start_idx) AS peak_idx,
  first(similarity ORDER BY round(similarity, 12) DESC, start_idx) AS peak_similarity
FROM qualifying
GROUP BY symb, episode
