-- Each observation's parsed date with its year, month and day.
WITH d AS (SELECT obs_id, observed_on, CASE WHEN regexp_matches(trim(observed_on), '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN try_strptime(substr(trim(observed_on), 1, 10), '%Y-%m-%d')::DATE END AS date FROM observations)
SELECT obs_id, observed_on, date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day FROM d
