-- Tracts per desert class in long form, classes named No and Yes.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
l AS (SELECT CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS is_desert FROM t)
SELECT CASE WHEN is_desert = 1 THEN 'Yes' ELSE 'No' END AS is_desert,
       'count' AS variable, CAST(count(*) AS BIGINT) AS value
FROM l GROUP BY l.is_desert
