SELECT (SELECT count(DISTINCT game_id) FROM fact) AS games,
       (SELECT count(DISTINCT username) FROM sides) AS players,
       (SELECT count(DISTINCT opening) FROM named) AS openings,
       (SELECT count(DISTINCT time_class) FROM named) AS time_classes,
       (SELECT count(DISTINCT platform) FROM named) AS platforms
