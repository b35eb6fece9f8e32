SELECT * EXCLUDE (origin) FROM documents_by_origin WHERE origin = 'service'
