SELECT CAST(200 * floor((white_rating + black_rating) / 400) AS INTEGER) AS rating_band, opening_id, opening, count(*) AS game_count
FROM named WHERE white_rating IS NOT NULL AND black_rating IS NOT NULL GROUP BY ALL
