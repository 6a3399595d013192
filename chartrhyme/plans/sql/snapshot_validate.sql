SELECT msg_partition, msg_offset, object_pos, symb,
  if(verdict = 'malformed', NULL, len(labels))::INT AS bar_count, verdict
FROM message_objects
