SELECT * FROM captures
WHERE site IN (SELECT line FROM site_list) OR NOT EXISTS (SELECT * FROM site_list WHERE line <> '')
