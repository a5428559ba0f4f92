-- Each distinct tract with its boundary, NULL where it has none.
WITH t AS (SELECT DISTINCT CensusTract FROM tract_atlas),
k AS (SELECT CensusTract, CASE WHEN length(CAST(CensusTract AS VARCHAR)) >= 11 THEN CAST(CensusTract AS VARCHAR) ELSE lpad(CAST(CensusTract AS VARCHAR), 11, '0') END AS g FROM t)
SELECT k.CensusTract, b.GEOID, b.ALAND, b.AWATER, b.geometry, b.crs
FROM k LEFT JOIN tract_boundaries b ON b.GEOID = k.g
