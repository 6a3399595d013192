SELECT p.symb, kind, start_ts, b.ts AS match_start_ts, similarity
FROM (SELECT *, unnest(['motif', 'outlier']) AS kind FROM self_similarity_profile) p
JOIN clean_bars b ON b.symb = p.symb AND b.idx = match_idx
QUALIFY row_number() OVER (
  PARTITION BY p.symb, kind ORDER BY round(similarity, 12) * if(kind = 'motif', -1, 1), start_idx
) = 1
