SELECT * FROM (VALUES
    (DATE '2010-04-01', DATE '2010-10-01'),
    (DATE '2010-10-01', DATE '2010-12-01'),
    (DATE '2010-12-01', DATE '2011-03-01')
) AS windows(window_from, window_to)
