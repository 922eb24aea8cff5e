-- uses: daily_trend
SELECT
    date AS "Date",
    num_stars AS "Stars",
    num_forks AS "Forks",
    num_issues_created AS "Issues Created",
    num_prs_created AS "PRs Created"
FROM daily_trend
ORDER BY date
