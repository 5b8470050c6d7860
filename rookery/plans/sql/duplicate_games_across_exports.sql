SELECT id AS game_id, count(*) AS downloads, count(DISTINCT export_user) AS export_users
FROM (SELECT DISTINCT id, export_user, fetched_at FROM lraw WHERE id IS NOT NULL)
GROUP BY id HAVING count(*) >= 2
