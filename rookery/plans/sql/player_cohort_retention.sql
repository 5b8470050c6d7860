WITH a AS (SELECT DISTINCT username, year(game_end_date) * 12 + month(game_end_date) - 1 AS m FROM sides),
c AS (SELECT *, min(m) OVER (PARTITION BY username) AS cohort FROM a)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month,
       CAST(m - cohort AS INTEGER) AS months_since, count(*) AS players
FROM c GROUP BY ALL
