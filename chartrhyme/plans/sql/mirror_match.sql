SELECT symb, start_idx, start_ts, end_ts, similarity AS correlation
FROM similarity_profile
WHERE similarity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 12), start_idx) = 1
