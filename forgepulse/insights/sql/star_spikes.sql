-- uses: star_events
SELECT
    *,
    coalesce(sum(stars) OVER (
        PARTITION BY repo_id ORDER BY date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS prior_stars
FROM (SELECT repo_id, date, count(DISTINCT user_id) AS stars FROM star_events GROUP BY ALL)
QUALIFY date >= DATE '2024-01-08' AND stars >= 5 AND 7 * stars >= 3 * prior_stars
