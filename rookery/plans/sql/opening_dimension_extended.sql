WITH coded AS (
  SELECT DISTINCT opening_name AS opening, opening_eco AS eco, id AS game FROM lraw
  UNION ALL
  SELECT DISTINCT nullif(replace(string_split(regexp_extract(pgn, '\[ECOUrl "([^"]*)"', 1), '/')[-1], '-', ' '), ''),
         nullif(regexp_extract(pgn, '\[ECO "([^"]*)"', 1), ''), url FROM craw
),
counted AS (SELECT opening, eco, count(*) AS n FROM coded WHERE eco IS NOT NULL GROUP BY ALL),
best AS (
  SELECT opening, eco FROM counted QUALIFY row_number() OVER (PARTITION BY opening ORDER BY n DESC, eco) = 1
)
SELECT id, opening, nullif(trim(regexp_replace(regexp_replace(replace(lower(opening), '''', ''),
         '[^\p{L}\p{Nd}]+', ' ', 'g'), '(^| )\p{Nd}.*$', '')), '') AS common_name, eco
FROM dim_opening LEFT JOIN best USING (opening) WHERE opening IS NOT NULL
