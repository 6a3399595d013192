SELECT file_id, object_pos, symb, NULL::VARCHAR AS label,
  if(object_pos IS NULL, 'malformed', 'no_symbol') AS reason
FROM history_objects
WHERE symb IS NULL
UNION
SELECT file_id, object_pos, symb, label, 'bad_price' FROM history_entries WHERE price IS NULL
UNION
SELECT file_id, object_pos, symb, label, 'conflicting_price'
FROM history_entries ANTI JOIN history_load USING (symb, label)
WHERE price IS NOT NULL
