SELECT symb, start_idx, start_tick_id, start_ts, end_ts, lo, span FROM tick_windows
