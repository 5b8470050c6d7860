SELECT title, count(DISTINCT name) AS players, count(DISTINCT id) AS games FROM (
  SELECT id, players_white_user_name AS name, players_white_user_title AS title FROM lraw
  UNION ALL
  SELECT id, players_black_user_name, players_black_user_title FROM lraw
) WHERE title IS NOT NULL GROUP BY title
