-- uses: clean_events
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS monday
    FROM clean_events
    WHERE user_id IS NOT NULL
),
members AS (
    SELECT user_id, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS size
    FROM weeks
    GROUP BY user_id
)
SELECT
    cohort_week,
    ((monday - cohort_week) // 7)::INTEGER AS weeks_since,
    size AS cohort_users,
    count(*) AS active_users,
    count(*) / size AS retention
FROM weeks JOIN members USING (user_id)
GROUP BY cohort_week, monday, size
