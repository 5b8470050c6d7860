SELECT time_class,
       CAST(10 * floor(len(list_filter(string_split_regex(trim(regexp_replace(moves, '\{[^}]*\}', ' ', 'g')), '\s+'),
                                       lambda t: t <> '' AND NOT ends_with(t, '.'))) / 10) AS INTEGER) AS plies_bucket,
       count(*) AS game_count
FROM named GROUP BY ALL
