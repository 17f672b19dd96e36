SELECT grain,
    CASE grain WHEN 'day' THEN start_time::DATE WHEN 'month' THEN date_trunc('month', start_time)::DATE
        WHEN 'year' THEN date_trunc('year', start_time)::DATE END AS period_start,
    all_levels, CASE WHEN NOT all_levels THEN facts.level END AS level,
    count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM facts, unnest(['day', 'month', 'year', 'all']) AS grains(grain), unnest([false, true]) AS scopes(all_levels)
WHERE start_time IS NOT NULL GROUP BY 1, 2, 3, 4
