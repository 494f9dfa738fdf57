-- with: calendar_days
SELECT day, day + INTERVAL 9 HOUR AS opens, day + INTERVAL 18 HOUR AS closes FROM calendar_days WHERE working
