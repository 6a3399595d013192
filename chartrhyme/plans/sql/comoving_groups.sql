WITH RECURSIVE links AS (
  SELECT unnest([symb_a, symb_b]) AS near, unnest([symb_b, symb_a]) AS far
  FROM pair_lead_lag
  WHERE round(correlation, 12) >= 0.4
),
reached(symb, member) AS (
  SELECT DISTINCT symb, symb FROM list_members
  UNION
  SELECT symb, far FROM reached JOIN links ON near = member
)
SELECT symb, min(member) AS group_symb, count(*) AS group_size, count(far) AS link_count
FROM reached LEFT JOIN links ON near = symb AND far = member
GROUP BY symb
