SELECT platform, time_control, count(*) AS game_count FROM (
  SELECT DISTINCT 'lichess' AS platform, id AS g,
         CASE WHEN clock_initial IS NULL AND clock_increment IS NULL THEN 'correspondence'
              ELSE CAST(clock_initial AS VARCHAR) || '+' || CAST(clock_increment AS VARCHAR) END AS time_control
  FROM lraw WHERE id IS NOT NULL
  UNION
  SELECT DISTINCT 'chessdotcom', url, time_control FROM craw WHERE url IS NOT NULL
) GROUP BY ALL
