-- uses: timed_events
SELECT
    repo_id,
    time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(back) AS window_start,
    count(DISTINCT user_id) AS stargazers
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timed_events)
WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL
GROUP BY ALL
HAVING stargazers >= 5
