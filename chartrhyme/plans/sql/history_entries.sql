SELECT file_id, object_pos, symb, unnest(bars, recursive := true)
FROM history_objects
WHERE symb IS NOT NULL
