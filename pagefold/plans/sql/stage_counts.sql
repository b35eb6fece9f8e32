SELECT window_from, window_to,
    (SELECT count(*) FROM selected_captures x WHERE x.window_from = w.window_from) AS n_captures,
    (SELECT count(*) FROM versions x WHERE x.window_from = w.window_from) AS n_versions,
    (SELECT count(*) FROM page_documents x WHERE x.window_from = w.window_from) AS n_pages,
    (SELECT count(*) FROM failed_versions x
     WHERE x.window_from = w.window_from AND reason IN ('no_reply', 'bad_reply')) AS n_unparsed,
    (SELECT count(*) FROM fragment_documents x WHERE x.window_from = w.window_from) AS n_documents,
    (SELECT count(*) FROM page_events x WHERE x.window_from = w.window_from) AS n_events
FROM standard_windows w
