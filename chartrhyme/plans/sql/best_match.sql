SELECT *, count(*) OVER (PARTITION BY symb) AS scored_windows
FROM similarity_profile
WHERE similarity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12) DESC, start_idx) = 1
