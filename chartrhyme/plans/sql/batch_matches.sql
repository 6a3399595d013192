-- The snapshot that each batch keeps of each symbol, matched or not.
SELECT *, max(last_label) OVER (PARTITION BY batch_start) AS version
FROM snapshot_matches
QUALIFY row_number() OVER (PARTITION BY batch_start, symb ORDER BY age) = 1
