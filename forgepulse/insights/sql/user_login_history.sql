-- uses: timed_events
WITH renames AS (
    SELECT user_id, event_time, max(user_login) AS name
    FROM timed_events
    WHERE user_id IS NOT NULL AND user_login IS NOT NULL
    GROUP BY user_id, event_time
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY user_id ORDER BY event_time)
)
SELECT
    user_id,
    row_number() OVER (history)::INTEGER AS version_no,
    name AS user_login,
    event_time AS valid_from,
    lead(event_time) OVER (history) AS valid_to
FROM renames
WINDOW history AS (PARTITION BY user_id ORDER BY event_time)
