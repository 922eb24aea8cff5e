-- uses: landed_events
SELECT
    date,
    user_id,
    user_login,
    count(DISTINCT repo_id) FILTER (event_type = 'WatchEvent') AS num_starred_projects,
    count(*) FILTER (event_type = 'IssuesEvent' AND action = 'opened') AS num_issues_created,
    count(*) FILTER (event_type = 'PullRequestEvent' AND action = 'opened') AS num_prs_created,
    bool_or(bool_or(is_new)) OVER (PARTITION BY date) AS rebuilt
FROM landed_events
GROUP BY date, user_id, user_login
