-- Row lines of the seven dumps: blank lines, XML declarations and root tags removed.
SELECT 'users_dump' AS table_name, line_id, value FROM (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value FROM users_dump
) WHERE NOT (lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = ''
          OR starts_with(lower(regexp_replace(value, '^\s+|\s+$', '', 'g')), '<?xml')
          OR lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('<users>', '</users>'))
UNION ALL
SELECT 'badges_dump' AS table_name, line_id, value FROM (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value FROM badges_dump
) WHERE NOT (lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = ''
          OR starts_with(lower(regexp_replace(value, '^\s+|\s+$', '', 'g')), '<?xml')
          OR lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('<badges>', '</badges>'))
UNION ALL
SELECT 'comments_dump' AS table_name, line_id, value FROM (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value FROM comments_dump
) WHERE NOT (lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = ''
          OR starts_with(lower(regexp_replace(value, '^\s+|\s+$', '', 'g')), '<?xml')
          OR lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('<comments>', '</comments>'))
UNION ALL
SELECT 'posts_dump' AS table_name, line_id, value FROM (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value FROM posts_dump
) WHERE NOT (lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = ''
          OR starts_with(lower(regexp_replace(value, '^\s+|\s+$', '', 'g')), '<?xml')
          OR lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('<posts>', '</posts>'))
UNION ALL
SELECT 'post_history_dump' AS table_name, line_id, value FROM (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value FROM post_history_dump
) WHERE NOT (lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = ''
          OR starts_with(lower(regexp_replace(value, '^\s+|\s+$', '', 'g')), '<?xml')
          OR lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('<posthistory>', '</posthistory>'))
UNION ALL
SELECT 'post_links_dump' AS table_name, line_id, value FROM (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value FROM post_links_dump
) WHERE NOT (lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = ''
          OR starts_with(lower(regexp_replace(value, '^\s+|\s+$', '', 'g')), '<?xml')
          OR lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('<postlinks>', '</postlinks>'))
UNION ALL
SELECT 'votes_dump' AS table_name, line_id, value FROM (
  SELECT line_id, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS value FROM votes_dump
) WHERE NOT (lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = ''
          OR starts_with(lower(regexp_replace(value, '^\s+|\s+$', '', 'g')), '<?xml')
          OR lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('<votes>', '</votes>'))
