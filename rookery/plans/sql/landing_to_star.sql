-- Shared definitions from the landed tables to the star schema, written for
-- DuckDB as an independent statement of what the Spark jobs compute. Each
-- query file appends its final SELECT to these definitions.
lx AS (
  SELECT DISTINCT source_url, fetched_at, line_no, line FROM lichess_exports
),
lraw AS (
  SELECT
    split_part(source_url, '/', 7) AS export_user, fetched_at, line_no,
    json_extract_string(line, '$.id') AS id,
    CAST(json_extract(line, '$.rated') AS BOOLEAN) AS rated,
    json_extract_string(line, '$.variant') AS variant,
    json_extract_string(line, '$.speed') AS speed,
    CAST(json_extract(line, '$.createdAt') AS BIGINT) AS createdAt,
    CAST(json_extract(line, '$.lastMoveAt') AS BIGINT) AS lastMoveAt,
    json_extract_string(line, '$.status') AS status,
    json_extract_string(line, '$.winner') AS winner,
    json_extract_string(line, '$.players.white.user.name') AS players_white_user_name,
    json_extract_string(line, '$.players.white.user.id') AS players_white_user_id,
    CAST(json_extract(line, '$.players.white.rating') AS BIGINT) AS players_white_rating,
    CAST(json_extract(line, '$.players.white.ratingDiff') AS BIGINT) AS players_white_ratingDiff,
    CAST(json_extract(line, '$.players.white.aiLevel') AS BIGINT) AS players_white_aiLevel,
    json_extract_string(line, '$.players.black.user.name') AS players_black_user_name,
    json_extract_string(line, '$.players.black.user.id') AS players_black_user_id,
    CAST(json_extract(line, '$.players.black.rating') AS BIGINT) AS players_black_rating,
    CAST(json_extract(line, '$.players.black.ratingDiff') AS BIGINT) AS players_black_ratingDiff,
    CAST(json_extract(line, '$.players.black.aiLevel') AS BIGINT) AS players_black_aiLevel,
    json_extract_string(line, '$.opening.eco') AS opening_eco,
    json_extract_string(line, '$.opening.name') AS opening_name,
    CAST(json_extract(line, '$.opening.ply') AS BIGINT) AS opening_ply,
    json_extract_string(line, '$.moves') AS moves,
    CAST(json_extract(line, '$.clock.initial') AS BIGINT) AS clock_initial,
    CAST(json_extract(line, '$.clock.increment') AS BIGINT) AS clock_increment,
    CAST(json_extract(line, '$.clock.totalTime') AS BIGINT) AS clock_totalTime,
    json_extract_string(line, '$.players.white.user.title') AS players_white_user_title,
    json_extract_string(line, '$.players.black.user.title') AS players_black_user_title
  FROM lx
),
idx AS (
  SELECT player, fetched_at, body,
         row_number() OVER (PARTITION BY player ORDER BY fetched_at DESC) AS rn
  FROM chessdotcom_index
),
listed AS (
  SELECT DISTINCT player, archive_url,
         CAST(split_part(archive_url, '/', 8) AS INTEGER) AS year,
         CAST(split_part(archive_url, '/', 9) AS INTEGER) AS month
  FROM (SELECT player, unnest(CAST(json_extract(body, '$.archives') AS VARCHAR[])) AS archive_url
        FROM idx WHERE rn = 1)
),
inuse AS (
  SELECT archive_url, fetched_at, body FROM (
    SELECT archive_url, fetched_at, body,
           row_number() OVER (PARTITION BY archive_url ORDER BY fetched_at DESC) AS rn
    FROM chessdotcom_archives
    WHERE http_status = 200 AND archive_url IN (SELECT archive_url FROM listed)
  ) WHERE rn = 1
),
elems0 AS (
  SELECT archive_url, fetched_at, arr, len(arr) AS element_count, unnest(range(len(arr))) AS element
  FROM (SELECT archive_url, fetched_at, json_extract(body, '$.games[*]') AS arr FROM inuse)
),
elems AS (
  SELECT archive_url, fetched_at, element_count, element, g,
    (json_type(g) IS DISTINCT FROM 'OBJECT'
     OR coalesce(json_type(g, '$.white'), 'NULL') NOT IN ('OBJECT', 'NULL')
     OR coalesce(json_type(g, '$.black'), 'NULL') NOT IN ('OBJECT', 'NULL')
     OR coalesce(json_type(g, '$.white.rating'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
     OR coalesce(json_type(g, '$.black.rating'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
     OR coalesce(json_type(g, '$.end_time'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
     OR coalesce(json_type(g, '$.start_time'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
     OR coalesce(json_type(g, '$.rated'), 'NULL') NOT IN ('BOOLEAN', 'NULL')) AS malformed
  FROM (SELECT archive_url, fetched_at, element_count, element, arr[element + 1] AS g FROM elems0)
),
craw AS (
  SELECT
    split_part(archive_url, '/', 6) AS player,
    CAST(split_part(archive_url, '/', 8) AS INTEGER) AS year,
    CAST(split_part(archive_url, '/', 9) AS INTEGER) AS month,
    archive_url, fetched_at, CAST(element AS INTEGER) AS element,
    json_extract_string(g, '$.url') AS url,
    json_extract_string(g, '$.pgn') AS pgn,
    json_extract_string(g, '$.time_control') AS time_control,
    CAST(json_extract(g, '$.end_time') AS BIGINT) AS end_time,
    CAST(json_extract(g, '$.rated') AS BOOLEAN) AS rated,
    CAST(json_extract(g, '$.start_time') AS BIGINT) AS start_time,
    json_extract_string(g, '$.fen') AS fen,
    json_extract_string(g, '$.time_class') AS time_class,
    json_extract_string(g, '$.rules') AS rules,
    CAST(json_extract(g, '$.white.rating') AS BIGINT) AS white_rating,
    json_extract_string(g, '$.white.result') AS white_result,
    json_extract_string(g, '$.white.username') AS white_username,
    CAST(json_extract(g, '$.black.rating') AS BIGINT) AS black_rating,
    json_extract_string(g, '$.black.result') AS black_result,
    json_extract_string(g, '$.black.username') AS black_username,
    json_extract_string(g, '$.eco') AS eco,
    json_extract_string(g, '$.tournament') AS tournament
  FROM elems WHERE NOT malformed
),
cstage AS (
  SELECT
    strftime(make_timestamp(end_time * 1000000), '%Y-%m-%d %H:%M:%S') AS game_end_time,
    strftime(make_timestamp(end_time * 1000000), '%Y-%m-%d') AS game_end_date,
    time_class, rated, white_username, white_rating, black_username, black_rating,
    CASE WHEN white_result = 'win' THEN 'white'
         WHEN black_result = 'win' THEN 'black'
         WHEN white_result = 'agree' OR black_result = 'agree' THEN 'draw'
         WHEN white_result = 'stalemate' OR black_result = 'stalemate' THEN 'stalemate' END AS winner,
    nullif(regexp_extract(pgn, '(?m)^\s*\[Termination\s+"((?:[^"\\]|\\.)*)"\s*\]', 1), '') AS termination,
    nullif(replace(string_split(nullif(regexp_extract(pgn, '(?m)^\s*\[ECOUrl\s+"((?:[^"\\]|\\.)*)"\s*\]', 1), ''), '/')[-1], '-', ' '), '') AS opening,
    nullif(trim(regexp_replace(regexp_replace(
      regexp_extract(pgn, '^(?:\s*\[\w+\s+"(?:[^"\\]|\\.)*"\])+([\s\S]*)$', 1),
      '(?:^|\s)(?:1-0|0-1|1/2-1/2|\*)\s*$', ''), '\s+', ' ', 'g')), '') AS moves,
    'chessdotcom' AS platform
  FROM craw
),
lstage AS (
  SELECT
    strftime(make_timestamp((lastMoveAt // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS game_end_time,
    strftime(make_timestamp((lastMoveAt // 1000) * 1000000), '%Y-%m-%d') AS game_end_date,
    speed AS time_class,
    players_white_user_name AS white_username, CAST(players_white_rating AS DOUBLE) AS white_rating,
    players_black_user_name AS black_username, CAST(players_black_rating AS DOUBLE) AS black_rating,
    CASE WHEN winner IN ('white', 'black') THEN winner
         WHEN winner IS NULL OR winner = '' THEN status END AS winner,
    status AS termination, opening_name AS opening, moves, 'lichess' AS platform
  FROM lraw
),
stacked AS (
  SELECT game_end_time, game_end_date, time_class, white_username,
         CAST(white_rating AS DOUBLE) AS white_rating, black_username,
         CAST(black_rating AS DOUBLE) AS black_rating, winner, termination, opening, moves, platform
  FROM cstage
  UNION ALL
  SELECT * FROM lstage
),
keyed AS (
  SELECT *, sha1(game_end_time || white_username || black_username) AS game_id FROM stacked
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY
      game_end_time ASC NULLS LAST, game_end_date ASC NULLS LAST, time_class ASC NULLS LAST,
      white_username ASC NULLS LAST, white_rating ASC NULLS LAST, black_username ASC NULLS LAST,
      black_rating ASC NULLS LAST, winner ASC NULLS LAST, termination ASC NULLS LAST,
      opening ASC NULLS LAST, moves ASC NULLS LAST, platform ASC NULLS LAST) AS rn
    FROM keyed WHERE game_id IS NOT NULL
  ) WHERE rn = 1
),
fact AS (
  SELECT game_id,
    CAST(year(CAST(game_end_date AS DATE)) AS INTEGER) AS year,
    CAST(game_end_time AS TIMESTAMP) AS game_end_time,
    CAST(CAST(game_end_date AS DATE) AS TIMESTAMP) AS game_end_date,
    sha1(time_class) AS time_class_id,
    sha1(white_username) AS white_id, TRY_CAST(trunc(white_rating) AS INTEGER) AS white_rating,
    sha1(black_username) AS black_id, TRY_CAST(trunc(black_rating) AS INTEGER) AS black_rating,
    winner, termination, sha1(opening) AS opening_id, moves, sha1(platform) AS platform_id
  FROM kept
),
dim_player AS (
  SELECT DISTINCT sha1(u) AS id, u AS username
  FROM (SELECT white_username AS u FROM kept UNION ALL SELECT black_username FROM kept)
),
dim_opening AS (SELECT DISTINCT sha1(opening) AS id, opening FROM kept),
dim_time_class AS (SELECT DISTINCT sha1(time_class) AS id, time_class FROM kept),
dim_platform AS (SELECT DISTINCT sha1(platform) AS id, platform FROM kept),
-- Games with names, and one row per (game, side) for player-level queries.
named AS (
  SELECT f.*, k.white_username, k.black_username, k.opening, k.time_class, k.platform
  FROM fact f JOIN kept k USING (game_id)
),
sides AS (
  SELECT game_id, game_end_time, game_end_date, platform, opening, time_class, winner,
         'white' AS color, white_username AS username, black_username AS opponent,
         white_rating AS rating
  FROM named
  UNION ALL
  SELECT game_id, game_end_time, game_end_date, platform, opening, time_class, winner,
         'black', black_username, white_username, black_rating
  FROM named
)
