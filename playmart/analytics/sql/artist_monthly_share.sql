WITH dated AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, user_id, artist_id FROM facts
    WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL
), weighed AS (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS all_plays,
        count(*) OVER (PARTITION BY month_start, user_id) AS own_plays,
        count(DISTINCT user_id) OVER (PARTITION BY month_start) AS audience
    FROM dated
)
SELECT month_start, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
    count(*) / all_plays AS play_share, sum(1 / own_plays) / audience AS listener_share
FROM weighed GROUP BY month_start, artist_id, all_plays, audience
