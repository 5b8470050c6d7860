SELECT s.staging_rows, s.chessdotcom_staging_rows, s.lichess_staging_rows, s.null_key_rows,
       f.fact_rows, s.staging_rows - s.null_key_rows - f.fact_rows AS duplicates_removed
FROM (SELECT count(*) AS staging_rows,
             count(*) FILTER (WHERE platform = 'chessdotcom') AS chessdotcom_staging_rows,
             count(*) FILTER (WHERE platform = 'lichess') AS lichess_staging_rows,
             count(*) FILTER (WHERE game_id IS NULL) AS null_key_rows FROM keyed) s,
     (SELECT count(*) AS fact_rows FROM fact) f
