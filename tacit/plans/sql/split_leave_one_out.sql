SELECT user_id, item_id, first_ts, split FROM held_out
