-- uses: refreshed_repo_daily, user_rollup_backfill
SELECT
    date,
    count(*) AS repo_rows,
    user_rows,
    sum(num_stars)::BIGINT AS num_stars,
    sum(num_forks)::BIGINT AS num_forks,
    sum(num_issues_created)::BIGINT AS num_issues_created,
    sum(num_prs_created)::BIGINT AS num_prs_created,
    num_starred_projects
FROM refreshed_repo_daily
JOIN (
    SELECT date, count(*) AS user_rows, sum(num_starred_projects)::BIGINT AS num_starred_projects
    FROM user_rollup_backfill
    GROUP BY date
) USING (date)
GROUP BY ALL
