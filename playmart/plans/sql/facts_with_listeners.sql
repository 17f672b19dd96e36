SELECT song_id, user_id, start_time, first_name, last_name, title
FROM facts JOIN users USING (user_id) JOIN songs USING (song_id)
