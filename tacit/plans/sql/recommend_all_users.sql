SELECT user_id, rank, item_id, score FROM candidates WHERE rank <= 10
