-- uses: clean_events
SELECT event_type, user_id, user_login, repo_id, repo_name, date, action FROM clean_events
