-- The lines of the input files; doc is the line if it is one valid JSON object, else null.
SELECT
    *,
    CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END::JSON AS doc
FROM archive_lines
WHERE ends_with(file_name, '.json.gz') AND NOT contains(file_name, '/')
