SELECT msg_partition, msg_offset, object_pos, pos, symb, arrived_at, label, price
FROM snapshot_bars
