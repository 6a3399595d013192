WITH stretches AS (
  SELECT symb, -1 AS start_idx, labels, prices FROM accepted_snapshots WHERE age = 1
  UNION ALL
  SELECT symb, start_idx, labels, prices FROM history_windows
),
priced AS (
  SELECT 'raw' AS basis, * FROM stretches
  UNION ALL
  SELECT 'adjusted', symb, start_idx, labels,
    list_transform(list_zip(labels, prices), lambda bar: bar[2] * $factor)
  FROM stretches LEFT JOIN symbol_actions USING (symb)
),
shaped AS (SELECT *, $shape FROM priced WHERE list_bool_and([isfinite(p) FOR p IN prices])),
best AS (
  SELECT symb, basis, w.labels[1] AS start_label, w.labels[59] AS end_label,
    $similarity AS similarity
  FROM shaped q JOIN shaped w USING (symb, basis)
  WHERE q.start_idx < 0 AND w.start_idx >= 0 AND q.span > 0 AND w.span > 0
  QUALIFY row_number() OVER (
    PARTITION BY symb, basis ORDER BY round(similarity, 12) DESC, w.start_idx
  ) = 1
)
SELECT symb, r.start_label AS raw_start_label, r.end_label AS raw_end_label,
  r.similarity AS raw_similarity, a.start_label AS adjusted_start_label,
  a.end_label AS adjusted_end_label, a.similarity AS adjusted_similarity,
  r.start_label IS DISTINCT FROM a.start_label AS match_changed
FROM (SELECT * FROM best WHERE basis = 'raw') r
FULL JOIN (SELECT * FROM best WHERE basis = 'adjusted') a USING (symb)
