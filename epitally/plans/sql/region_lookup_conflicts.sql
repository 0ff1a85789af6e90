-- Countries listed under more than one continent.
WITH lookup AS (SELECT DISTINCT trim(regexp_replace(lower(replace(name, ',', ' ')), '\s+', ' ', 'g')) AS country, trim(regexp_replace(lower(replace(region, ',', ' ')), '\s+', ' ', 'g')) AS continent FROM region_lookup)
SELECT country, list_sort(list(continent)) AS continents FROM lookup GROUP BY country HAVING count(*) >= 2
