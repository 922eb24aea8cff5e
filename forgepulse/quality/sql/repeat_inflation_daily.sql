-- uses: dedup_events
SELECT
    date,
    sum(if(event_type = 'IssuesEvent', copies, 0))::BIGINT AS issues_counted,
    sum(if(event_type = 'IssuesEvent', copies - 1, 0))::BIGINT AS issues_repeated,
    sum(if(event_type = 'PullRequestEvent', copies, 0))::BIGINT AS prs_counted,
    sum(if(event_type = 'PullRequestEvent', copies - 1, 0))::BIGINT AS prs_repeated
FROM dedup_events
WHERE event_type IN ('IssuesEvent', 'PullRequestEvent') AND action = 'opened'
GROUP BY date
