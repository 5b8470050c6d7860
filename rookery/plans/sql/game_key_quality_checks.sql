SELECT * FROM (
  SELECT 'game_id_not_null' AS "check", count(*) FILTER (WHERE game_id IS NULL) AS observed
  FROM (SELECT DISTINCT game_id FROM keyed)
  UNION ALL
  SELECT 'game_id_unique', count(*) - count(DISTINCT game_id) FROM (SELECT DISTINCT game_id FROM keyed)
) c, LATERAL (SELECT 0 AS expected, c.observed = 0 AS passed)
