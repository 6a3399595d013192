SELECT symb, pattern_id, pattern_name, $similarity AS similarity
FROM accepted_snapshots w LEFT JOIN usable_patterns q ON q.span * w.span > 0
WHERE age = 1
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, pattern_id) = 1
