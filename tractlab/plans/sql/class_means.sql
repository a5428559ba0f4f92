-- Mean of three measures per desert class, in long form.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
l AS (SELECT CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS is_desert,
             CASE WHEN isnan(MedianFamilyIncome) THEN NULL ELSE MedianFamilyIncome END AS MedianFamilyIncome,
             CASE WHEN isnan(lahunvhalfshare) THEN NULL ELSE lahunvhalfshare END AS lahunvhalfshare,
             CASE WHEN isnan(lasnaphalfshare) THEN NULL ELSE lasnaphalfshare END AS lasnaphalfshare
      FROM t)
SELECT 'MedianFamilyIncome' AS measure, CAST(is_desert AS INTEGER) AS is_desert, avg(MedianFamilyIncome) AS mean FROM l GROUP BY is_desert
UNION ALL
SELECT 'lahunvhalfshare', CAST(is_desert AS INTEGER), avg(lahunvhalfshare) FROM l GROUP BY is_desert
UNION ALL
SELECT 'lasnaphalfshare', CAST(is_desert AS INTEGER), avg(lasnaphalfshare) FROM l GROUP BY is_desert
