-- Stores of each kind in 2011 and 2016, in counties with, without and of unknown food deserts.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
c AS (SELECT CAST(CensusTract // 1000000 AS BIGINT) AS FIPS,
             max(CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END) AS d
      FROM t GROUP BY 1),
s AS (SELECT e.*, CASE c.d WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'Unknown' END AS desert FROM env_stores e LEFT JOIN c ON c.FIPS = e.FIPS),
l AS (SELECT 'GROC' AS store, desert, GROC11 AS a, GROC16 AS b FROM s UNION ALL
      SELECT 'SUPERC', desert, SUPERC11, SUPERC16 FROM s UNION ALL
      SELECT 'CONVS', desert, CONVS11, CONVS16 FROM s UNION ALL
      SELECT 'SPECS', desert, SPECS11, SPECS16 FROM s UNION ALL
      SELECT 'WICS', desert, WICS11, WICS16 FROM s),
g AS (SELECT store, desert, count(*) AS counties, sum(a) AS a, sum(b) AS b FROM l
      WHERE a IS NOT NULL AND NOT isnan(a) AND b IS NOT NULL AND NOT isnan(b) GROUP BY store, desert)
SELECT k.store, d.desert, coalesce(g.counties, 0) AS counties, coalesce(g.a, 0.0) AS stores_2011,
       coalesce(g.b, 0.0) AS stores_2016, CASE WHEN g.a <> 0 THEN 100 * (g.b - g.a) / g.a END AS change_pct
FROM (SELECT unnest(['GROC', 'SUPERC', 'CONVS', 'SPECS', 'WICS']) AS store) k
CROSS JOIN (SELECT unnest(['Yes', 'No', 'Unknown']) AS desert) d
LEFT JOIN g ON g.store = k.store AND g.desert = d.desert
