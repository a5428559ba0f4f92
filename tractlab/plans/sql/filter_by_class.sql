-- Median family income of the desert tracts only.
WITH t AS (SELECT DISTINCT * FROM tract_atlas)
SELECT CensusTract, CASE WHEN isnan(MedianFamilyIncome) THEN NULL ELSE MedianFamilyIncome END AS MedianFamilyIncome
FROM t WHERE CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END = 1
