-- uses: clean_events
SELECT
    date,
    CASE
        WHEN user_login IS NULL THEN 'unknown'
        WHEN ends_with(user_login, '[bot]') THEN 'bot'
        ELSE 'person'
    END AS account_kind,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    count(*) FILTER (event_type = 'IssuesEvent' AND action = 'opened') AS num_issues_created,
    count(*) FILTER (event_type = 'PullRequestEvent' AND action = 'opened') AS num_prs_created,
    count(*) / sum(count(*)) OVER (PARTITION BY date) AS event_share
FROM clean_events
GROUP BY date, account_kind
