SELECT f.opening_id, o.opening, count(*) AS game_count
FROM fact f LEFT JOIN dim_opening o ON f.opening_id = o.id
GROUP BY f.opening_id, o.opening
ORDER BY game_count DESC, o.opening ASC NULLS LAST
