SELECT seq, user_id, item_id, ts, event_no, split FROM ordered_events
