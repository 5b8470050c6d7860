SELECT archive_url, fetched_at, max(element_count) AS element_count, count(*) FILTER (WHERE malformed) AS malformed_count
FROM elems GROUP BY archive_url, fetched_at HAVING count(*) FILTER (WHERE malformed) > 0
