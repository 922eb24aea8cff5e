-- Each user's earliest star on each repository.
-- uses: star_events
SELECT user_id, repo_id, min(date) AS date FROM star_events GROUP BY user_id, repo_id
