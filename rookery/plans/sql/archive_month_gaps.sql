SELECT s.player, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month
FROM (SELECT player, min(year * 12 + month - 1) AS lo, max(year * 12 + month - 1) AS hi FROM listed GROUP BY player) s,
     LATERAL (SELECT unnest(range(s.lo + 1, s.hi)) AS m)
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.player = s.player AND l.year * 12 + l.month - 1 = m)
