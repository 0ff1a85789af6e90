-- Truncated weekly continent statistics over the death-file lines admitted by the top 100 lines.
WITH lines AS (
  SELECT file, line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS line FROM series_lines
),
split AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                           lambda t: replace(CASE WHEN length(t) >= 2 AND t[1] = '"' AND t[-1] = '"' THEN t[2:-2] ELSE t END,
                                        '""', '"')) AS fields
  FROM lines
),
headers AS (SELECT DISTINCT ON (file) file, line AS header, fields AS header_fields FROM split WHERE line_no = 1),
data AS (
  SELECT s.*, h.header, h.header_fields,
         CASE WHEN h.header IS NULL OR len(s.fields) <> len(h.header_fields) THEN 'field_count'
              WHEN NOT COALESCE(list_bool_and(list_transform(s.fields[5:],
                     lambda c: regexp_full_match(c, '-?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL)), true)
                THEN 'bad_count' END AS reason
  FROM split s LEFT JOIN headers h USING (file)
  WHERE s.line_no <> 1 AND trim(s.line) <> '' AND s.line IS DISTINCT FROM h.header
),
valid AS (
  SELECT file, line_no,
         CASE WHEN fields[1] IS NULL OR trim(regexp_replace(lower(replace(fields[1], ',', ' ')), '\s+', ' ', 'g')) IN ('', 'nan') THEN trim(regexp_replace(lower(replace(fields[2], ',', ' ')), '\s+', ' ', 'g')) ELSE trim(regexp_replace(lower(replace(fields[1], ',', ' ')), '\s+', ' ', 'g')) END AS entity,
         trim(regexp_replace(lower(replace(fields[2], ',', ' ')), '\s+', ' ', 'g')) AS country,
         list_transform(header_fields[5:], lambda d: CAST(strptime(trim(d), '%m/%d/%y') AS DATE)) AS dates,
         list_transform(fields[5:], lambda c: CAST(c AS BIGINT)) AS "values"
  FROM (SELECT *, row_number() OVER (PARTITION BY file, line ORDER BY line_no) AS copy FROM data WHERE reason IS NULL)
  WHERE copy = 1
),
daily AS (
  SELECT *, list_transform(list_zip("values", list_prepend(NULL, "values"[1:-2])),
                           lambda z: CASE WHEN z[2] IS NULL THEN z[1] ELSE greatest(z[1] - z[2], 0) END) AS d
  FROM valid
),
pts AS (SELECT file, line_no, entity, country, unnest(range(len(d))) AS x, unnest(d) AS y FROM daily),
trend AS (
  SELECT file, line_no, entity, country,
         CASE WHEN count(*) >= 2 THEN
           CAST(count(*) * sum(CAST(x AS HUGEINT) * y) - sum(CAST(x AS HUGEINT)) * sum(CAST(y AS HUGEINT)) AS DOUBLE)
           / CAST(count(*) * sum(CAST(x AS HUGEINT) * x) - sum(CAST(x AS HUGEINT)) * sum(CAST(x AS HUGEINT)) AS DOUBLE) END AS slope
  FROM pts GROUP BY ALL
),
top AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY slope DESC, entity, country, file, line_no) AS rank
                       FROM trend WHERE slope IS NOT NULL) WHERE rank <= 100),
lookup AS (SELECT DISTINCT trim(regexp_replace(lower(replace(name, ',', ' ')), '\s+', ' ', 'g')) AS country, trim(regexp_replace(lower(replace(region, ',', ' ')), '\s+', ' ', 'g')) AS continent FROM region_lookup),
long AS (SELECT entity, country, unnest(dates) AS date, unnest(d) AS daily FROM daily
         WHERE entity IN (SELECT entity FROM top)),
totals AS (SELECT l.continent, g.date, sum(g.daily) AS t FROM long g JOIN lookup l USING (country) GROUP BY ALL)
SELECT continent, CAST(isoyear(date) AS INTEGER) AS year, 'W' || CAST(week(date) AS VARCHAR) AS week,
       CAST(max(t) AS BIGINT) AS max, CAST(min(t) AS BIGINT) AS min,
       CAST(sum(t) // count(*) AS DOUBLE) AS avg,
       sqrt(CAST(sum(CAST(t AS HUGEINT) * t) - 2 * (sum(t) // count(*)) * sum(t)
                 + count(*) * (sum(t) // count(*)) * (sum(t) // count(*)) AS DOUBLE) / count(*)) AS dev_std
FROM totals GROUP BY ALL
