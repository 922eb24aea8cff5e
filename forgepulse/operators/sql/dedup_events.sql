-- uses: clean_events
SELECT
    event_id, event_type, user_id, user_login, repo_id, repo_name, date, action,
    count(*) AS copies
FROM (SELECT *, CASE WHEN event_id IS NULL THEN row_number() OVER () END AS apart FROM clean_events)
GROUP BY event_id, event_type, user_id, user_login, repo_id, repo_name, date, action, apart
