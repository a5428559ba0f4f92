-- Distinct tracts per desert class.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
l AS (SELECT CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS is_desert FROM t)
SELECT CAST(is_desert AS INTEGER) AS is_desert, CAST(count(*) AS BIGINT) AS tracts
FROM l GROUP BY is_desert
