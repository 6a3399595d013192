WITH placed AS (
  SELECT *,
    row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, start_idx) AS place
  FROM snapshot_scores
  WHERE age = 1 AND is_past
)
SELECT end_label, count(*) AS symbol_count, avg(similarity) AS mean_similarity,
  count(*) FILTER (place = 1) AS best_count
FROM placed
GROUP BY end_label
