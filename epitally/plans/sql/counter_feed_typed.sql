-- Typed bulletin rows: exact copies once, header copies and unreadable report times dropped,
-- counters read leniently (anything but an optional sign and ASCII digits is 0).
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
)
SELECT * FROM typed
