SELECT p.player,
       count(l.archive_url) AS listed,
       count(l.archive_url) FILTER (WHERE u.ok > 0) AS downloaded,
       count(l.archive_url) FILTER (WHERE u.ok = 0) AS failed,
       count(l.archive_url) FILTER (WHERE u.archive_url IS NULL) AS missing,
       coalesce(sum(u.throttled) FILTER (WHERE l.archive_url IS NOT NULL), 0) AS throttled_downloads
FROM (SELECT DISTINCT player FROM chessdotcom_index) p
LEFT JOIN listed l ON l.player = p.player
LEFT JOIN (SELECT archive_url, count(*) FILTER (WHERE http_status = 200) AS ok,
                  count(DISTINCT fetched_at) FILTER (WHERE http_status = 429) AS throttled
           FROM chessdotcom_archives GROUP BY archive_url) u ON u.archive_url = l.archive_url
GROUP BY p.player
