SELECT symb, batch_start, if(round(similarity, 12) >= 0.9, 'raised', 'cleared') AS alert,
  start_label, similarity
FROM batch_matches
WHERE similarity IS NOT NULL
QUALIFY alert <> lag(alert, 1, 'cleared') OVER (PARTITION BY symb ORDER BY batch_start)
