-- uses: clean_events
WITH days AS (SELECT DISTINCT user_id, date FROM clean_events WHERE user_id IS NOT NULL),
streaks AS (
    SELECT user_id, min(date) AS streak_start, count(*) AS streak_days
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY user_id ORDER BY date))::INTEGER AS run
        FROM days
    )
    GROUP BY user_id, run
)
SELECT
    user_id,
    sum(streak_days)::BIGINT AS active_days,
    max(streak_days) AS streak_days,
    first(streak_start ORDER BY streak_days DESC, streak_start) AS streak_start
FROM streaks
GROUP BY user_id
