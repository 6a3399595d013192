SELECT topic, msg_partition, msg_offset + 1 AS first_missing,
  lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1 AS last_missing,
  last_missing - first_missing + 1 AS missing_count
FROM (
  SELECT topic, msg_partition, msg_offset FROM archived_records
  UNION SELECT topic, msg_partition, msg_offset FROM snapshot_messages
)
QUALIFY missing_count > 0
