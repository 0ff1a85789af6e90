-- Countries ranked by the slope of their daily totals; no slope, no rank.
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
daily AS (SELECT country, date, sum(daily) AS cases FROM inc GROUP BY ALL),
slopes AS (
  SELECT country, CASE WHEN count(*) >= 2 THEN
    CAST(count(*) * sum(CAST(x AS HUGEINT) * y) - sum(CAST(x AS HUGEINT)) * sum(CAST(y AS HUGEINT)) AS DOUBLE)
    / CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(CAST(x AS HUGEINT)) AS DOUBLE) END AS slope FROM (
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY date) - 1 AS x, cases AS y FROM daily)
  GROUP BY country)
SELECT country, slope,
       CASE WHEN slope IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY slope IS NULL ORDER BY slope DESC, country) AS BIGINT) END AS rank
FROM slopes
