SELECT player, archive_url, year, month FROM listed
