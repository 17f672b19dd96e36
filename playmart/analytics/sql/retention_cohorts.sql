WITH cohorts AS (
    SELECT userid, date_trunc('week', make_timestamp(min(registration) * 1000))::DATE AS cohort_week
    FROM app_log WHERE userid IS NOT NULL AND registration IS NOT NULL GROUP BY userid
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM cohorts
)
SELECT cohort_week, ((utc_day - cohort_week) // 7)::INT AS week_no, cohort_size, count(DISTINCT userid) AS active,
    count(DISTINCT userid) / cohort_size AS retention
FROM sized JOIN plays USING (userid) WHERE utc_day >= cohort_week GROUP BY 1, 2, 3
