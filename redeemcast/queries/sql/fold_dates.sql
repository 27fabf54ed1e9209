SELECT * FROM (VALUES
    ('train', DATE '2016-03-02', DATE '2016-05-01', DATE '2016-05-16', DATE '2016-06-15'),
    ('validate', DATE '2016-01-16', DATE '2016-03-16', DATE '2016-03-31', DATE '2016-04-30'),
    ('test', DATE '2016-04-17', DATE '2016-06-16', DATE '2016-07-01', NULL),
    ('backfill 1', DATE '2016-01-01', NULL, DATE '2016-03-16', DATE '2016-04-15'),
    ('backfill 2', DATE '2016-02-01', NULL, DATE '2016-04-16', DATE '2016-05-16'),
    ('backfill 3', DATE '2016-03-03', NULL, DATE '2016-05-17', DATE '2016-06-16')
) AS dates (fold, history_start, middle_start, label_start, label_end)
