-- Truncated weekly statistics of continent totals over the series admitted by the top 100.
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
trend AS (
  SELECT entity, country, CASE WHEN count(*) >= 2 THEN
    CAST(count(*) * sum(CAST(x AS HUGEINT) * y) - sum(CAST(x AS HUGEINT)) * sum(CAST(y AS HUGEINT)) AS DOUBLE)
    / CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(CAST(x AS HUGEINT)) AS DOUBLE) END AS slope, CAST(count(*) AS INTEGER) AS days
  FROM (SELECT entity, country, position AS x, daily AS y FROM inc) GROUP BY entity, country
),
top AS (
  SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY slope DESC, entity, country) AS INTEGER) AS rank,
                        entity, country, slope FROM trend WHERE slope IS NOT NULL) WHERE rank <= 100
),
lookup AS (SELECT DISTINCT trim(regexp_replace(lower(replace(name, ',', ' ')), '\s+', ' ', 'g')) AS country, trim(regexp_replace(lower(replace(region, ',', ' ')), '\s+', ' ', 'g')) AS continent FROM region_lookup),
totals AS (SELECT l.continent, i.date, sum(i.daily) AS t FROM inc i JOIN lookup l USING (country)
           WHERE i.entity IN (SELECT entity FROM top) GROUP BY ALL)
SELECT continent, CAST(isoyear(date) AS INTEGER) AS year, 'W' || CAST(week(date) AS VARCHAR) AS week,
       CAST(max(t) AS BIGINT) AS max, CAST(min(t) AS BIGINT) AS min,
       CAST(sum(t) // count(*) AS DOUBLE) AS avg,
       sqrt(CAST(sum(CAST(t AS HUGEINT) * t) - 2 * (sum(t) // count(*)) * sum(t)
                 + count(*) * (sum(t) // count(*)) * (sum(t) // count(*)) AS DOUBLE) / count(*)) AS dev_std
FROM totals GROUP BY ALL
