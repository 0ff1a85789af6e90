-- Every place ranked by its monthly slope, with the number ranked that month.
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
mtrend AS (
  SELECT entity, country, year, month, CASE WHEN count(*) >= 2 THEN
    CAST(count(*) * sum(CAST(x AS HUGEINT) * y) - sum(CAST(x AS HUGEINT)) * sum(CAST(y AS HUGEINT)) AS DOUBLE)
    / CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(CAST(x AS HUGEINT)) AS DOUBLE) END AS slope, CAST(count(*) AS INTEGER) AS days
  FROM (SELECT entity, country, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
               row_number() OVER (PARTITION BY entity, country, year(date), month(date) ORDER BY date) - 1 AS x,
               daily AS y FROM inc)
  GROUP BY ALL
)
SELECT year, month, entity, country, slope,
       CAST(row_number() OVER (PARTITION BY year, month ORDER BY slope DESC, entity, country) AS BIGINT) AS rank,
       CAST(count(*) OVER (PARTITION BY year, month) AS BIGINT) AS ranked
FROM mtrend WHERE slope IS NOT NULL
