-- uses: repo_daily
SELECT
    grain,
    date_trunc(grain, date)::DATE AS period_start,
    repo_id,
    repo_name,
    count(*) AS active_days,
    sum(num_stars)::BIGINT AS num_stars,
    sum(num_forks)::BIGINT AS num_forks,
    sum(num_issues_created)::BIGINT AS num_issues_created,
    sum(num_prs_created)::BIGINT AS num_prs_created
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM repo_daily)
GROUP BY ALL
