-- Least-squares line of poverty rate on income per value of LILATracts_halfAnd10.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
l AS (SELECT LILATracts_halfAnd10 AS g,
             CASE WHEN isnan(MedianFamilyIncome) THEN NULL ELSE MedianFamilyIncome END AS x,
             CASE WHEN isnan(PovertyRate) THEN NULL ELSE PovertyRate END AS y
      FROM t WHERE LILATracts_halfAnd10 IS NOT NULL),
f AS (SELECT g, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_slope(y, x) AS slope,
             regr_intercept(y, x) AS intercept FROM l GROUP BY g)
SELECT CAST(g AS INTEGER) AS target_value, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN intercept END AS intercept
FROM f
