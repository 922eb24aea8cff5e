-- The repository rollup over both deliveries.
-- uses: landed_events
SELECT
    date,
    repo_id,
    repo_name,
    count(DISTINCT user_id) FILTER (event_type = 'WatchEvent') AS num_stars,
    count(DISTINCT user_id) FILTER (event_type = 'ForkEvent') AS num_forks,
    count(*) FILTER (event_type = 'IssuesEvent' AND action = 'opened') AS num_issues_created,
    count(*) FILTER (event_type = 'PullRequestEvent' AND action = 'opened') AS num_prs_created
FROM landed_events
GROUP BY ALL
