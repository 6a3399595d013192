WITH placed AS (
  SELECT *,
    row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, start_idx) AS place
  FROM snapshot_scores
  WHERE age = 1
)
SELECT symb, arg_min(start_label, place) AS any_start_label,
  arg_min(similarity, place) AS any_similarity,
  arg_min(start_label, place) FILTER (is_past) AS past_start_label,
  arg_min(similarity, place) FILTER (is_past) AS past_similarity,
  arg_min(is_past, place) AS best_is_past
FROM placed
GROUP BY symb
