WITH traded AS (
  SELECT *, $shape FROM (SELECT symb, start_idx, bars_after, volumes AS prices FROM bar_windows)
),
scores AS (
  SELECT symb, w.start_idx, start_ts, end_ts, p.similarity AS price_similarity,
    $similarity AS volume_similarity
  FROM similarity_profile p JOIN traded w USING (symb, start_idx) JOIN traded q USING (symb)
  WHERE q.bars_after = 0
)
SELECT *, (price_similarity + volume_similarity) / 2 AS similarity
FROM scores
WHERE similarity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, start_idx) = 1
