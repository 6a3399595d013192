WITH moves AS (
  SELECT symb, batch_start, start_idx, similarity,
    abs(start_idx - lag(start_idx) OVER (PARTITION BY symb ORDER BY batch_start)) >= 59 AS is_jump
  FROM batch_matches
  WHERE similarity IS NOT NULL
),
runs AS (
  SELECT *, count(*) FILTER (is_jump) OVER (PARTITION BY symb ORDER BY batch_start) AS run
  FROM moves
)
SELECT symb, count(*) AS match_count, count(*) FILTER (is_jump) AS jump_count,
  list_max(map_values(histogram(run)))::BIGINT AS longest_run,
  count(DISTINCT start_idx) AS distinct_windows,
  min(similarity) AS min_similarity, max(similarity) AS max_similarity
FROM runs
GROUP BY symb
