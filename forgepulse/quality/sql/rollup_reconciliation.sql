-- uses: repo_daily, user_daily
SELECT
    date, repo_stars, user_stars, repo_stars - user_stars AS star_gap,
    repo_issues, user_issues, repo_prs, user_prs
FROM (
    SELECT
        date,
        sum(num_stars)::BIGINT AS repo_stars,
        sum(num_issues_created)::BIGINT AS repo_issues,
        sum(num_prs_created)::BIGINT AS repo_prs
    FROM repo_daily
    GROUP BY date
)
JOIN (
    SELECT
        date,
        sum(num_starred_projects)::BIGINT AS user_stars,
        sum(num_issues_created)::BIGINT AS user_issues,
        sum(num_prs_created)::BIGINT AS user_prs
    FROM user_daily
    GROUP BY date
) USING (date)
