SELECT msg_partition, msg_offset, object_pos, symb, last_label, start_idx, start_label, end_label,
  similarity
FROM snapshot_matches
