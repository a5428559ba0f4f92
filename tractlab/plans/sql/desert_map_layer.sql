-- One row per distinct tract: padded code, Yes/No class, boundary geometry and crs.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
k AS (SELECT CASE WHEN length(CAST(CensusTract AS VARCHAR)) >= 11 THEN CAST(CensusTract AS VARCHAR) ELSE lpad(CAST(CensusTract AS VARCHAR), 11, '0') END AS GEOID, CASE WHEN CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END = 1 THEN 'Yes' ELSE 'No' END AS desert FROM t)
SELECT k.GEOID, k.desert, b.geometry, b.crs FROM k LEFT JOIN tract_boundaries b ON b.GEOID = k.GEOID
