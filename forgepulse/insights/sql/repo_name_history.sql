-- uses: timed_events
WITH renames AS (
    SELECT repo_id, event_time, max(repo_name) AS name
    FROM timed_events
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
    GROUP BY repo_id, event_time
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY repo_id ORDER BY event_time)
)
SELECT
    repo_id,
    row_number() OVER (history)::INTEGER AS version_no,
    name AS repo_name,
    event_time AS valid_from,
    lead(event_time) OVER (history) AS valid_to
FROM renames
WINDOW history AS (PARTITION BY repo_id ORDER BY event_time)
