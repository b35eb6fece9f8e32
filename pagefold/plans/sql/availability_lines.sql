SELECT url, content, min(capture_day) AS day, min(capture_day) || ';True' AS line FROM listed_captures GROUP BY ALL
