-- Every place's monthly slope labelled with the nearest final top-50 centre (ties to the lower number).
WITH top AS (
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
SELECT year, month, rank, entity, country, slope FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY slope DESC, entity, country) AS INTEGER) AS rank
  FROM mtrend WHERE slope IS NOT NULL) WHERE rank <= 50
),
pts AS (SELECT year, month, entity, country, slope FROM top),
d AS (SELECT year, month, list_sort(list(DISTINCT slope)) AS v FROM pts GROUP BY year, month),
c0 AS (SELECT year, month,
              list_transform(range(4), lambda i: v[CAST(floor(i * (len(v) - 1) / 3) AS INTEGER) + 1]) AS cs
       FROM d),
a1 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c0 c USING (year, month)),
m1 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a1 GROUP BY year, month, j),
c1 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c0) o
        LEFT JOIN m1 m USING (year, month, j) GROUP BY o.year, o.month),
a2 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c1 c USING (year, month)),
m2 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a2 GROUP BY year, month, j),
c2 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c1) o
        LEFT JOIN m2 m USING (year, month, j) GROUP BY o.year, o.month),
a3 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c2 c USING (year, month)),
m3 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a3 GROUP BY year, month, j),
c3 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c2) o
        LEFT JOIN m3 m USING (year, month, j) GROUP BY o.year, o.month),
a4 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c3 c USING (year, month)),
m4 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a4 GROUP BY year, month, j),
c4 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c3) o
        LEFT JOIN m4 m USING (year, month, j) GROUP BY o.year, o.month),
a5 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c4 c USING (year, month)),
m5 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a5 GROUP BY year, month, j),
c5 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c4) o
        LEFT JOIN m5 m USING (year, month, j) GROUP BY o.year, o.month),
a6 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c5 c USING (year, month)),
m6 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a6 GROUP BY year, month, j),
c6 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c5) o
        LEFT JOIN m6 m USING (year, month, j) GROUP BY o.year, o.month),
a7 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c6 c USING (year, month)),
m7 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a7 GROUP BY year, month, j),
c7 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c6) o
        LEFT JOIN m7 m USING (year, month, j) GROUP BY o.year, o.month),
a8 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c7 c USING (year, month)),
m8 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a8 GROUP BY year, month, j),
c8 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c7) o
        LEFT JOIN m8 m USING (year, month, j) GROUP BY o.year, o.month),
a9 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c8 c USING (year, month)),
m9 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a9 GROUP BY year, month, j),
c9 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c8) o
        LEFT JOIN m9 m USING (year, month, j) GROUP BY o.year, o.month),
a10 AS (SELECT p.year, p.month, p.slope, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j FROM pts p JOIN c9 c USING (year, month)),
m10 AS (SELECT year, month, j, list_reduce(list(slope ORDER BY slope), lambda x, y: x + y) / count(*) AS mean
        FROM a10 GROUP BY year, month, j),
c10 AS (SELECT o.year, o.month, list(coalesce(m.mean, o.c) ORDER BY o.j) AS cs
        FROM (SELECT year, month, unnest(range(4)) AS j, unnest(cs) AS c FROM c9) o
        LEFT JOIN m10 m USING (year, month, j) GROUP BY o.year, o.month),
fin AS (
  SELECT p.year, p.month, p.entity, p.country, list_min(list_transform(range(4), lambda j: struct_pack(d := abs(c.cs[j + 1] - p.slope), j := j))).j AS j,
         list_transform(list_sort(list_transform(range(4), lambda k: struct_pack(v := c.cs[k + 1], k := k))),
                        lambda s: s.k) AS order_k,
         c.cs
  FROM pts p JOIN c10 c USING (year, month)
),
labelled AS (SELECT *, CAST(list_position(order_k, j) - 1 AS INTEGER) AS cluster FROM fin),
numbered AS (
  SELECT c.year, c.month, CAST(n.i AS INTEGER) AS cluster,
         c.cs[list_transform(list_sort(list_transform(range(4), lambda k: struct_pack(v := c.cs[k + 1], k := k))),
                             lambda s: s.k)[n.i + 1] + 1] AS centroid
  FROM c10 c, range(4) AS n(i)
),
arr AS (SELECT year, month, list(centroid ORDER BY cluster) AS cs FROM numbered GROUP BY year, month),
all_trends AS (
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
  SELECT * FROM mtrend WHERE slope IS NOT NULL
)
SELECT t.entity, t.country, t.year, t.month, t.slope,
       CAST(list_min(list_transform(range(len(a.cs)), lambda q: struct_pack(d := abs(a.cs[q + 1] - t.slope), q := q))).q AS INTEGER) AS cluster
FROM all_trends t JOIN arr a USING (year, month)
