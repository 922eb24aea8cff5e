-- uses: clean_events
WITH labelled AS (
    SELECT
        *,
        coalesce(
            try_cast(regexp_extract(file_name, '^\d{4}-\d\d-\d\d') AS DATE) <= date + 1, true
        ) AS on_time,
        CASE WHEN on_time THEN event_type END AS counted
    FROM clean_events
),
per_repo AS (
    SELECT
        date,
        count(*) FILTER (on_time) AS on_time_events,
        count(*) FILTER (NOT on_time) AS late_events,
        count(DISTINCT user_id) FILTER (counted = 'WatchEvent') AS num_stars,
        count(DISTINCT user_id) FILTER (counted = 'ForkEvent') AS num_forks,
        count(*) FILTER (counted = 'IssuesEvent' AND action = 'opened') AS num_issues_created,
        count(*) FILTER (counted = 'PullRequestEvent' AND action = 'opened') AS num_prs_created
    FROM labelled
    GROUP BY date, repo_id, repo_name
)
SELECT
    date,
    sum(on_time_events)::BIGINT AS on_time_events,
    sum(late_events)::BIGINT AS late_events,
    sum(num_stars)::BIGINT AS num_stars,
    sum(num_forks)::BIGINT AS num_forks,
    sum(num_issues_created)::BIGINT AS num_issues_created,
    sum(num_prs_created)::BIGINT AS num_prs_created
FROM per_repo
GROUP BY date
