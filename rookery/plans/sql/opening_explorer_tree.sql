WITH played AS (
  SELECT winner, list_filter(string_split_regex(trim(regexp_replace(moves, '\{[^}]*\}', ' ', 'g')), '\s+'),
                             lambda t: t <> '' AND NOT ends_with(t, '.')) AS m FROM fact WHERE moves IS NOT NULL
),
begun AS (SELECT winner, m, unnest(range(1, len(m) + 1)) AS n FROM played)
SELECT array_to_string(m[1:n], ' ') AS line, CAST(n AS INTEGER) AS ply, count(*) AS games,
       count(*) FILTER (winner = 'white') AS white_wins, count(*) FILTER (winner = 'black') AS black_wins,
       count(*) FILTER (winner IS NULL OR winner NOT IN ('white', 'black')) AS other_results
FROM begun GROUP BY 1, 2 HAVING count(*) >= 10
