-- All areas' increases added up per day.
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
incr AS (
  SELECT area, date,
         CASE WHEN follows THEN healed - prev_h ELSE healed END AS healed,
         CASE WHEN follows THEN swabs - prev_s ELSE swabs END AS swabs,
         NOT follows AS after_gap
  FROM (
    SELECT *, COALESCE(date - lag(date) OVER w = 1, false) AS follows,
           lag(healed) OVER w AS prev_h, lag(swabs) OVER w AS prev_s
    FROM current WINDOW w AS (PARTITION BY area ORDER BY date))
)
SELECT date, CAST(sum(healed) AS BIGINT) AS healed, CAST(sum(swabs) AS BIGINT) AS swabs,
       CAST(count(*) AS BIGINT) AS areas
FROM incr GROUP BY date
