-- uses: user_daily_in_range
SELECT row_number() OVER (ORDER BY total_activity DESC, user_id, user_login)::INTEGER AS rank_no, *
FROM (
    SELECT
        user_id,
        user_login,
        sum(num_starred_projects)::BIGINT AS num_starred_projects,
        sum(num_issues_created)::BIGINT AS num_issues_created,
        sum(num_prs_created)::BIGINT AS num_prs_created,
        sum(num_starred_projects + num_issues_created + num_prs_created)::BIGINT AS total_activity
    FROM user_daily_in_range
    WHERE user_id IS NOT NULL AND user_login IS NOT NULL
    GROUP BY user_id, user_login
)
QUALIFY rank_no <= 20
