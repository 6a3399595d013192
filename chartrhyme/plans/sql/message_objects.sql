WITH texts AS (
  SELECT DISTINCT struct_pack(msg_partition, msg_offset, arrived_at) AS id, payload AS body
  FROM snapshot_messages
  WHERE topic = 'live_bars'
),
$wide_entries
$verdicts
