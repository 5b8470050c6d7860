WITH c AS (SELECT username, color, opening, count(*) AS n FROM sides GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY username, color) AS color_games FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY username, color ORDER BY n DESC, opening) AS rk FROM t WHERE opening IS NOT NULL)
SELECT username, color, opening, n AS opening_games, CAST(color_games AS BIGINT) AS color_games, n / color_games AS share
FROM r WHERE rk = 1
