WITH ended AS (
  SELECT *, CASE WHEN winner = 'white' THEN '1-0' WHEN winner = 'black' THEN '0-1'
                 WHEN winner IN ('draw', 'stalemate', 'outoftime') OR termination LIKE 'Game drawn%' THEN '1/2-1/2'
                 ELSE '*' END AS result,
         string_split(moves, ' ') AS words
  FROM named
)
SELECT game_id,
  '[Event "?"]' || chr(10) || '[Site "' || platform || '"]' || chr(10)
  || '[Date "' || strftime(game_end_date, '%Y.%m.%d') || '"]' || chr(10) || '[Round "?"]' || chr(10)
  || '[White "' || replace(replace(white_username, '\', '\\'), '"', '\"') || '"]' || chr(10)
  || '[Black "' || replace(replace(black_username, '\', '\\'), '"', '\"') || '"]' || chr(10)
  || '[Result "' || result || '"]' || chr(10)
  || coalesce('[WhiteElo "' || white_rating || '"]' || chr(10), '')
  || coalesce('[BlackElo "' || black_rating || '"]' || chr(10), '')
  || coalesce('[Opening "' || replace(replace(opening, '\', '\\'), '"', '\"') || '"]' || chr(10), '')
  || coalesce('[Termination "' || termination || '"]' || chr(10), '') || chr(10)
  || CASE WHEN moves IS NULL OR moves = '' THEN ''
          WHEN platform = 'lichess' THEN array_to_string(list_transform(range(1, len(words) + 1), lambda i:
            CASE WHEN i % 2 = 1 THEN ((i + 1) // 2) || '. ' ELSE '' END || words[i]), ' ') || ' '
          ELSE moves || ' ' END
  || result || chr(10) AS pgn
FROM ended
