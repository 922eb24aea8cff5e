-- uses: timed_events
SELECT
    date_trunc('hour', event_time) AS hour_start,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'WatchEvent') AS star_events,
    count(*) FILTER (event_type = 'ForkEvent') AS fork_events,
    count(*) FILTER (event_type = 'IssuesEvent' AND action = 'opened') AS num_issues_created,
    count(*) FILTER (event_type = 'PullRequestEvent' AND action = 'opened') AS num_prs_created
FROM timed_events
GROUP BY ALL
