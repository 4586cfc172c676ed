SELECT feed, stop_ref, min(list_position) AS list_position FROM monitored_stops GROUP BY ALL
