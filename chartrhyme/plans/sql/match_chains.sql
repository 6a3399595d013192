WITH RECURSIVE parents AS (
  SELECT symb, start_idx, match_idx AS parent_idx FROM window_neighbours
  WHERE match_idx < start_idx AND round(similarity, 12) >= 0.8
),
chains AS (
  SELECT symb, start_idx, NULL::BIGINT AS parent_idx, start_idx AS root_idx, 0 AS depth
  FROM bar_windows ANTI JOIN parents USING (symb, start_idx)
  WHERE span > 0
  UNION ALL
  SELECT child.symb, child.start_idx, child.parent_idx, root_idx, depth + 1
  FROM chains JOIN parents child ON child.symb = chains.symb AND child.parent_idx = chains.start_idx
)
SELECT * FROM chains
