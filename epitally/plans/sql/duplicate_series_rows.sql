-- Raw rows occurring more than once, compared on all columns (the row as one struct).
SELECT r.province, r.country, CAST(count(*) AS BIGINT) AS copies
FROM (SELECT place_series AS r FROM place_series)
GROUP BY r HAVING count(*) >= 2
