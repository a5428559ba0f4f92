-- The 11-character code of each distinct tract and whether a boundary has it.
WITH t AS (SELECT DISTINCT CensusTract FROM tract_atlas),
k AS (SELECT CensusTract, CASE WHEN length(CAST(CensusTract AS VARCHAR)) >= 11 THEN CAST(CensusTract AS VARCHAR) ELSE lpad(CAST(CensusTract AS VARCHAR), 11, '0') END AS GEOID FROM t)
SELECT k.CensusTract, k.GEOID, EXISTS (SELECT 1 FROM tract_boundaries b WHERE b.GEOID = k.GEOID) AS matched FROM k
