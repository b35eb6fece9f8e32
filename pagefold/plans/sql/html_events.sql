SELECT * EXCLUDE (origin) FROM events_by_origin WHERE origin = 'html'
