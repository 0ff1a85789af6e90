-- Distinct normalised (country, continent) pairs.
WITH lookup AS (SELECT DISTINCT trim(regexp_replace(lower(replace(name, ',', ' ')), '\s+', ' ', 'g')) AS country, trim(regexp_replace(lower(replace(region, ',', ' ')), '\s+', ' ', 'g')) AS continent FROM region_lookup)
SELECT * FROM lookup
