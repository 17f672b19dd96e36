SELECT userid, sessionid, ts, artist, song FROM last_plays
