SELECT user_id, first_name || last_name AS full_name FROM users
