WITH seen AS (
  SELECT symb, label FROM history_load
  UNION ALL
  SELECT symb, NULL FROM accepted_snapshots
)
SELECT symb, name, count(label) AS history_bars, greatest(history_bars - 58, 0) AS window_count,
  max(label) AS last_history_label, count(*) - history_bars AS snapshot_count,
  CASE
    WHEN history_bars = 0 THEN 'no_history'
    WHEN history_bars < 59 THEN 'short_history'
    WHEN snapshot_count = 0 THEN 'not_live'
    ELSE 'ready'
  END AS status
FROM seen LEFT JOIN symbol_names_load USING (symb)
GROUP BY symb, name
