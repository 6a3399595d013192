SELECT batch_start,
  row_number() OVER (PARTITION BY batch_start ORDER BY round(similarity, 12) DESC, symb)::INT
    AS match_rank,
  symb, name, version, start_label, end_label, similarity,
  count(*) OVER (PARTITION BY batch_start) AS matched_symbols
FROM batch_matches LEFT JOIN symbol_names_load USING (symb)
WHERE similarity IS NOT NULL
QUALIFY match_rank <= 10
