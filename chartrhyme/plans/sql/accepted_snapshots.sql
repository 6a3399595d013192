-- `age` is 1 for a symbol's newest snapshot.
SELECT *, labels[59] AS last_label, $shape,
  row_number() OVER (
    PARTITION BY symb
    ORDER BY labels[59] DESC, arrived_at DESC, msg_partition DESC, msg_offset DESC, object_pos DESC
  ) AS age
FROM message_objects
WHERE verdict = 'accepted'
