-- Chance-corrected agreement of users' cleaned acquisition channel with their cleaned device.
WITH l AS (
  SELECT regexp_replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS a,
         regexp_replace(lower(regexp_replace(device, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS b
  FROM app_users
),
k AS (SELECT * FROM l WHERE a IS NOT NULL AND b IS NOT NULL),
x AS (SELECT sum(c * (c - 1) / 2.0) AS x FROM (SELECT count(*) AS c FROM k GROUP BY a, b)),
ra AS (SELECT sum(c * (c - 1) / 2.0) AS a FROM (SELECT count(*) AS c FROM k GROUP BY a)),
rb AS (SELECT sum(c * (c - 1) / 2.0) AS b FROM (SELECT count(*) AS c FROM k GROUP BY b)),
n AS (SELECT count(*) AS n FROM k)
SELECT CAST(n AS BIGINT) AS users,
       CASE WHEN (ra.a + rb.b) / 2 - ra.a * rb.b / (n * (n - 1) / 2.0) = 0 THEN 1.0
            ELSE (x.x - ra.a * rb.b / (n * (n - 1) / 2.0)) / ((ra.a + rb.b) / 2 - ra.a * rb.b / (n * (n - 1) / 2.0)) END AS ari
FROM n, x, ra, rb
