-- uses: repo_daily
SELECT row_number() OVER (ORDER BY gain DESC, repo_id)::INTEGER AS rank_no, *
FROM (
    SELECT
        repo_id,
        coalesce(sum(num_stars) FILTER (date >= DATE '2024-01-25'), 0)::BIGINT AS recent_stars,
        coalesce(sum(num_stars) FILTER (date < DATE '2024-01-25'), 0)::BIGINT AS previous_stars,
        recent_stars - previous_stars AS gain
    FROM repo_daily
    WHERE repo_id IS NOT NULL AND date BETWEEN DATE '2024-01-18' AND DATE '2024-01-31'
    GROUP BY repo_id
)
WHERE gain > 0
QUALIFY rank_no <= 20
