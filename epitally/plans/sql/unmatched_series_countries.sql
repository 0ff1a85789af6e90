-- Series countries without a lookup entry, with their number of places.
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
lookup AS (SELECT DISTINCT trim(regexp_replace(lower(replace(name, ',', ' ')), '\s+', ' ', 'g')) AS country, trim(regexp_replace(lower(replace(region, ',', ' ')), '\s+', ' ', 'g')) AS continent FROM region_lookup)
SELECT country, CAST(count(DISTINCT entity) AS BIGINT) AS series FROM long
WHERE country NOT IN (SELECT country FROM lookup) GROUP BY country
