-- The built-in overrides: New Year breaks, other days off and one working Saturday.
SELECT make_date(y, 1, unnest(generate_series(1, last_day))) AS cal_date, false AS is_working
FROM (VALUES (2020, 8), (2021, 8), (2022, 9), (2023, 8)) AS breaks(y, last_day)
UNION ALL
SELECT (y || '-' || unnest(string_split(days_off, ' ')))::DATE, false
FROM (VALUES
    (2020, '02-24 03-09 05-01 05-04 05-05 05-08 05-11 06-12 10-04'),
    (2021, '02-23 03-08 05-01 05-07 06-12 11-04'),
    (2022, '02-23 03-07 03-08 05-01 05-02 05-03 05-09 05-10 06-13 11-04'),
    (2023, '02-23 02-24 03-08 05-01 05-08 05-09 06-12 11-06')
) AS holidays(y, days_off)
UNION ALL
SELECT DATE '2022-03-05', true
