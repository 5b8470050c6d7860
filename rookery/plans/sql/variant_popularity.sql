SELECT platform, variant, count(*) AS game_count FROM (
  SELECT DISTINCT 'lichess' AS platform, id AS g, variant FROM lraw WHERE id IS NOT NULL
  UNION
  SELECT DISTINCT 'chessdotcom', url, rules FROM craw WHERE url IS NOT NULL
) GROUP BY ALL
