SELECT seq, user_id, item_id, rating, ts, event_no FROM ordered_events WHERE event_no <= 10000
