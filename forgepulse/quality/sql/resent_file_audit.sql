WITH earlier AS (
    SELECT
        file_name, event_id, type, actor.id AS user_id, actor.login, repo.id AS repo_id, repo.name,
        payload.action, created_at
    FROM raw_events
),
later AS (
    SELECT
        file_name, event_id, type, actor.id AS user_id, actor.login, repo.id AS repo_id, repo.name,
        payload.action, created_at
    FROM backfill_events
)
SELECT
    file_name,
    count(*) FILTER (part = 'first') AS first_rows,
    count(*) FILTER (part = 'second') AS second_rows,
    count(*) FILTER (part = 'added') AS rows_added,
    count(*) FILTER (part = 'withdrawn') AS rows_withdrawn
FROM (
    SELECT file_name, 'first' AS part FROM earlier
    UNION ALL SELECT file_name, 'second' FROM later
    UNION ALL SELECT file_name, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT file_name, 'withdrawn' FROM (FROM earlier EXCEPT ALL FROM later)
)
GROUP BY file_name
HAVING first_rows > 0 AND second_rows > 0
