-- uses: first_stars
SELECT
    repo_id,
    date,
    count(*) AS new_stargazers,
    sum(count(*)) OVER (history RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS last_7_days,
    sum(count(*)) OVER (history)::BIGINT AS total_stargazers
FROM first_stars
GROUP BY repo_id, date
WINDOW history AS (PARTITION BY repo_id ORDER BY date)
