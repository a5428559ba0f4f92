-- The food-desert label of each distinct tract.
WITH t AS (SELECT DISTINCT * FROM tract_atlas)
SELECT CensusTract, CAST(CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS INTEGER) AS is_desert FROM t
