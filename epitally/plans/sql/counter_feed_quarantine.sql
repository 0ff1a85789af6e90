-- Distinct bulletin rows that cannot be used: header copies, then unreadable report times.
SELECT area, report_time, received_at,
       CASE WHEN report_time = 'report_time' AND area = 'area' THEN 'header' ELSE 'bad_time' END AS reason
FROM (SELECT DISTINCT * FROM national_bulletins)
WHERE (report_time = 'report_time' AND area = 'area')
   OR (CASE WHEN regexp_full_match(report_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(report_time, '%Y-%m-%dT%H:%M:%S')
            WHEN regexp_full_match(report_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(report_time, '%Y-%m-%d') END) IS NULL
