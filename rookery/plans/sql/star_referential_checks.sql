SELECT "check", observed, 0 AS expected, observed = 0 AS passed FROM (
  SELECT 'white_id' AS "check",
         (SELECT count(*) FROM fact WHERE white_id IS NOT NULL AND white_id NOT IN (SELECT id FROM dim_player WHERE id IS NOT NULL))
       + (SELECT count(*) FROM (SELECT id FROM dim_player WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS observed
  UNION ALL
  SELECT 'black_id',
         (SELECT count(*) FROM fact WHERE black_id IS NOT NULL AND black_id NOT IN (SELECT id FROM dim_player WHERE id IS NOT NULL))
       + (SELECT count(*) FROM (SELECT id FROM dim_player WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL
  SELECT 'opening_id',
         (SELECT count(*) FROM fact WHERE opening_id IS NOT NULL AND opening_id NOT IN (SELECT id FROM dim_opening WHERE id IS NOT NULL))
       + (SELECT count(*) FROM (SELECT id FROM dim_opening WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL
  SELECT 'time_class_id',
         (SELECT count(*) FROM fact WHERE time_class_id IS NOT NULL AND time_class_id NOT IN (SELECT id FROM dim_time_class WHERE id IS NOT NULL))
       + (SELECT count(*) FROM (SELECT id FROM dim_time_class WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
  UNION ALL
  SELECT 'platform_id',
         (SELECT count(*) FROM fact WHERE platform_id IS NOT NULL AND platform_id NOT IN (SELECT id FROM dim_platform WHERE id IS NOT NULL))
       + (SELECT count(*) FROM (SELECT id FROM dim_platform WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
)
