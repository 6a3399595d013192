WITH parsed AS (
  SELECT file_id, CASE WHEN json_valid(body) THEN json_extract(body, '$$[*]') END AS items
  FROM name_files
),
entries AS (
  SELECT file_id, generate_subscripts(items, 1) AS pos, unnest(items) AS item
  FROM parsed
  WHERE list_bool_and(list_transform(items, lambda o: json_type(o) = 'OBJECT'))
)
SELECT item ->> 'symb' AS symb,
  CASE WHEN json_type(item, '$$.name') = 'VARCHAR' THEN nullif(item ->> 'name', '') END AS name
FROM entries
WHERE json_type(item, '$$.symb') = 'VARCHAR' AND symb <> ''
QUALIFY row_number() OVER (PARTITION BY symb ORDER BY file_id DESC, pos DESC) = 1
