-- Every line of the seven dumps, without one leading byte-order mark and one trailing CR.
SELECT 'users_dump' AS table_name, line_id, file,
       regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value
FROM users_dump
UNION ALL
SELECT 'badges_dump' AS table_name, line_id, file,
       regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value
FROM badges_dump
UNION ALL
SELECT 'comments_dump' AS table_name, line_id, file,
       regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value
FROM comments_dump
UNION ALL
SELECT 'posts_dump' AS table_name, line_id, file,
       regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value
FROM posts_dump
UNION ALL
SELECT 'post_history_dump' AS table_name, line_id, file,
       regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value
FROM post_history_dump
UNION ALL
SELECT 'post_links_dump' AS table_name, line_id, file,
       regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value
FROM post_links_dump
UNION ALL
SELECT 'votes_dump' AS table_name, line_id, file,
       regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value
FROM votes_dump
