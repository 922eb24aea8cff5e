-- uses: dedup_events
SELECT
    *,
    sum(opened - closed) OVER (PARTITION BY repo_id, item_kind ORDER BY date)::BIGINT
        AS backlog_change
FROM (
    SELECT
        repo_id,
        CASE event_type WHEN 'IssuesEvent' THEN 'issue' ELSE 'pull_request' END AS item_kind,
        date,
        count(*) FILTER (action != 'closed') AS opened,
        count(*) FILTER (action = 'closed') AS closed
    FROM dedup_events
    WHERE repo_id IS NOT NULL
        AND event_type IN ('IssuesEvent', 'PullRequestEvent')
        AND action IN ('opened', 'reopened', 'closed')
    GROUP BY ALL
)
