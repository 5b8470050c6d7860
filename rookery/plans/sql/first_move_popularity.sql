SELECT platform,
       list_filter(string_split_regex(trim(regexp_replace(moves, '\{[^}]*\}', ' ', 'g')), '\s+'),
                   lambda t: t <> '' AND NOT ends_with(t, '.'))[1] AS first_move,
       count(*) AS game_count
FROM named GROUP BY ALL
