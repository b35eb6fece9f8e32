SELECT raw, parsed, strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') AS iso
FROM date_instants
WHERE raw IN (SELECT unnest(date_texts) FROM reply_objects)
