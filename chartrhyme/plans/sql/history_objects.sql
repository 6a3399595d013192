WITH texts AS (SELECT file_id AS id, body FROM history_files),
$wide_entries
SELECT id AS file_id, object_pos, symb, bars FROM entries
