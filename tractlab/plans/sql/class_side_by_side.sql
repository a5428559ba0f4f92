-- The two classes' means of each measure side by side.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
l AS (SELECT CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS is_desert,
             CASE WHEN isnan(MedianFamilyIncome) THEN NULL ELSE MedianFamilyIncome END AS MedianFamilyIncome,
             CASE WHEN isnan(lahunvhalfshare) THEN NULL ELSE lahunvhalfshare END AS lahunvhalfshare,
             CASE WHEN isnan(lasnaphalfshare) THEN NULL ELSE lasnaphalfshare END AS lasnaphalfshare
      FROM t)
SELECT 'MedianFamilyIncome' AS measure, avg(MedianFamilyIncome) FILTER (WHERE is_desert = 0) AS mean_no,
       avg(MedianFamilyIncome) FILTER (WHERE is_desert = 1) AS mean_yes FROM l
UNION ALL
SELECT 'lahunvhalfshare', avg(lahunvhalfshare) FILTER (WHERE is_desert = 0),
       avg(lahunvhalfshare) FILTER (WHERE is_desert = 1) FROM l
UNION ALL
SELECT 'lasnaphalfshare', avg(lasnaphalfshare) FILTER (WHERE is_desert = 0),
       avg(lasnaphalfshare) FILTER (WHERE is_desert = 1) FROM l
