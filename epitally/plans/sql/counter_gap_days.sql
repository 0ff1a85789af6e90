-- Days missing between an area's first and last reported day.
WITH typed AS (
  SELECT area, report_time, received_at, CAST(instant AS DATE) AS date,
         COALESCE(h, 0) AS healed, COALESCE(s, 0) AS swabs,
         h IS NOT NULL AS healed_ok, s IS NOT NULL AS swabs_ok
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(report_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(report_time, '%Y-%m-%dT%H:%M:%S')
           WHEN regexp_full_match(report_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(report_time, '%Y-%m-%d') END AS instant,
      CASE WHEN regexp_full_match(healed, '[+-]?[0-9]+') THEN TRY_CAST(healed AS BIGINT) END AS h,
      CASE WHEN regexp_full_match(swabs, '[+-]?[0-9]+') THEN TRY_CAST(swabs AS BIGINT) END AS s
    FROM (SELECT DISTINCT * FROM national_bulletins)
  )
  WHERE NOT (report_time = 'report_time' AND area = 'area') AND instant IS NOT NULL
),
current AS (
  SELECT area, date, healed, swabs, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY area, date
                                 ORDER BY received_at DESC, report_time DESC, healed DESC, swabs DESC) AS rn
    FROM typed) WHERE rn = 1
),
span AS (SELECT area, min(date) AS lo, max(date) AS hi FROM current GROUP BY area)
SELECT s.area, CAST(d.day AS DATE) AS date
FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS day) d
WHERE CAST(d.day AS DATE) > s.lo AND CAST(d.day AS DATE) < s.hi
  AND NOT EXISTS (SELECT 1 FROM current c WHERE c.area = s.area AND c.date = CAST(d.day AS DATE))
