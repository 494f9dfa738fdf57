-- Every date that the checks can meet, and whether it is a working day.
SELECT day, is_working AS override, coalesce(is_working, isodow(day) <= 5) AS working
FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS day)
LEFT JOIN calendar_overrides ON cal_date = day
