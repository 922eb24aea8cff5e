-- uses: request_ranges, repo_daily
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY sum(num_stars) DESC, repo_id, repo_name
    )::INTEGER AS rank_no,
    repo_id,
    repo_name,
    sum(num_stars)::BIGINT AS num_stars
FROM request_ranges JOIN repo_daily ON date BETWEEN range_start AND range_end
WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
GROUP BY request_id, top_n, repo_id, repo_name
QUALIFY rank_no <= top_n
