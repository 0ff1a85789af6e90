-- Daily new cases per continent over the matched places.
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
lookup AS (SELECT DISTINCT trim(regexp_replace(lower(replace(name, ',', ' ')), '\s+', ' ', 'g')) AS country, trim(regexp_replace(lower(replace(region, ',', ' ')), '\s+', ' ', 'g')) AS continent FROM region_lookup)
SELECT l.continent, i.date, CAST(sum(i.daily) AS BIGINT) AS cases, CAST(count(*) AS BIGINT) AS series
FROM inc i JOIN lookup l USING (country) GROUP BY ALL
