-- uses: timed_events
WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM timed_events
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM paused
)
SELECT
    user_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS event_count,
    count(DISTINCT repo_id) AS repo_count
FROM numbered
GROUP BY user_id, session_no
