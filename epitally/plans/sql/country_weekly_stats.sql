-- Per country and ISO week: max, min, exact mean and population deviation of daily cases.
WITH keyed AS (
  SELECT * EXCLUDE (province, country, lat, lon),
         trim(regexp_replace(lower(replace(country, ',', ' ')), '\s+', ' ', 'g')) AS c_n,
         CASE WHEN province IS NULL OR trim(regexp_replace(lower(replace(province, ',', ' ')), '\s+', ' ', 'g')) IN ('', 'nan') THEN trim(regexp_replace(lower(replace(country, ',', ' ')), '\s+', ' ', 'g')) ELSE trim(regexp_replace(lower(replace(province, ',', ' ')), '\s+', ' ', 'g')) END AS e_n
  FROM (SELECT DISTINCT * FROM place_series)
),
unpivoted AS (UNPIVOT keyed ON COLUMNS('^d_') INTO NAME day VALUE v),
long AS (
  SELECT e_n AS entity, c_n AS country, CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS date,
         CAST(sum(v) AS BIGINT) AS value
  FROM unpivoted GROUP BY ALL
),
inc AS (
  SELECT entity, country, date, CAST(position AS INTEGER) AS position, value AS cumulative,
         CASE WHEN position = 0 THEN value ELSE greatest(value - prev, 0) END AS daily
  FROM (SELECT *, row_number() OVER w - 1 AS position, lag(value) OVER w AS prev
        FROM long WINDOW w AS (PARTITION BY entity, country ORDER BY date))
),
totals AS (SELECT country AS continent, date, sum(daily) AS t FROM inc GROUP BY ALL)
SELECT continent AS country, year, week, max, min, avg, dev_std FROM (SELECT continent, CAST(isoyear(date) AS INTEGER) AS year, 'W' || CAST(week(date) AS VARCHAR) AS week,
       CAST(max(t) AS BIGINT) AS max, CAST(min(t) AS BIGINT) AS min,
       CAST(sum(t) AS DOUBLE) / count(*) AS avg,
       sqrt(CAST(count(*) * sum(CAST(t AS HUGEINT) * t) - sum(CAST(t AS HUGEINT)) * sum(CAST(t AS HUGEINT)) AS DOUBLE)) / count(*) AS dev_std
FROM totals GROUP BY ALL)
