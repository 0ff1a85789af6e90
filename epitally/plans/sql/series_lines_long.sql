-- Valid data lines of the death files, one row per line and header date.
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
)
SELECT file, line_no, entity, country, p.date, p.value FROM (
  SELECT file, line_no, entity, country, unnest(list_zip(dates, "values")) AS z FROM valid),
  LATERAL (SELECT z[1] AS date, z[2] AS value) p
