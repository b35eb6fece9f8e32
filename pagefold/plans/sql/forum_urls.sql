SELECT url,
    contains(url, '/forum') AND NOT list_bool_or([
        contains(url, marker)
        FOR marker IN ['/forum/profil', '/forum/list', '/forum/login.php', '/forum/admin', '/forum/posting',
                       '/forum/mods', '/forum/pm', 'folder_id=', 'forum/register', 'forum/addon', 'forum/control',
                       'forum/read', 'forum/login', 'forum/edit', 'forum/follow', '-quote', '.html?', '.php']
    ]) AS is_forum,
    count(*) AS n_captures
FROM captures
GROUP BY url
