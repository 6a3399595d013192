WITH texts AS (
  SELECT DISTINCT struct_pack(topic, msg_partition, msg_offset, arrived_at) AS id, payload AS body
  FROM snapshot_messages
  WHERE topic IN ('live_bars', 'live_bars_trial')
),
$wide_entries
$verdicts
