-- Pearson r of every ordered pair of the trimmed numeric measures and the label.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
u AS (
SELECT CensusTract, 0 AS pos, 'Urban' AS col, CASE WHEN isnan(CAST("Urban" AS DOUBLE)) THEN NULL ELSE CAST("Urban" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 1 AS pos, 'Pop2010' AS col, CASE WHEN isnan(CAST("Pop2010" AS DOUBLE)) THEN NULL ELSE CAST("Pop2010" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 2 AS pos, 'OHU2010' AS col, CASE WHEN isnan(CAST("OHU2010" AS DOUBLE)) THEN NULL ELSE CAST("OHU2010" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 3 AS pos, 'GroupQuartersFlag' AS col, CASE WHEN isnan(CAST("GroupQuartersFlag" AS DOUBLE)) THEN NULL ELSE CAST("GroupQuartersFlag" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 4 AS pos, 'NUMGQTRS' AS col, CASE WHEN isnan(CAST("NUMGQTRS" AS DOUBLE)) THEN NULL ELSE CAST("NUMGQTRS" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 5 AS pos, 'PCTGQTRS' AS col, CASE WHEN isnan(CAST("PCTGQTRS" AS DOUBLE)) THEN NULL ELSE CAST("PCTGQTRS" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 6 AS pos, 'LILATracts_halfAnd10' AS col, CASE WHEN isnan(CAST("LILATracts_halfAnd10" AS DOUBLE)) THEN NULL ELSE CAST("LILATracts_halfAnd10" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 7 AS pos, 'LILATracts_Vehicle' AS col, CASE WHEN isnan(CAST("LILATracts_Vehicle" AS DOUBLE)) THEN NULL ELSE CAST("LILATracts_Vehicle" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 8 AS pos, 'HUNVFlag' AS col, CASE WHEN isnan(CAST("HUNVFlag" AS DOUBLE)) THEN NULL ELSE CAST("HUNVFlag" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 9 AS pos, 'LowIncomeTracts' AS col, CASE WHEN isnan(CAST("LowIncomeTracts" AS DOUBLE)) THEN NULL ELSE CAST("LowIncomeTracts" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 10 AS pos, 'PovertyRate' AS col, CASE WHEN isnan(CAST("PovertyRate" AS DOUBLE)) THEN NULL ELSE CAST("PovertyRate" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 11 AS pos, 'MedianFamilyIncome' AS col, CASE WHEN isnan(CAST("MedianFamilyIncome" AS DOUBLE)) THEN NULL ELSE CAST("MedianFamilyIncome" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 12 AS pos, 'LAhalfand10' AS col, CASE WHEN isnan(CAST("LAhalfand10" AS DOUBLE)) THEN NULL ELSE CAST("LAhalfand10" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 13 AS pos, 'LATracts_half' AS col, CASE WHEN isnan(CAST("LATracts_half" AS DOUBLE)) THEN NULL ELSE CAST("LATracts_half" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 14 AS pos, 'LATractsVehicle_20' AS col, CASE WHEN isnan(CAST("LATractsVehicle_20" AS DOUBLE)) THEN NULL ELSE CAST("LATractsVehicle_20" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 15 AS pos, 'lawhitehalfshare' AS col, CASE WHEN isnan(CAST("lawhitehalfshare" AS DOUBLE)) THEN NULL ELSE CAST("lawhitehalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 16 AS pos, 'lablackhalfshare' AS col, CASE WHEN isnan(CAST("lablackhalfshare" AS DOUBLE)) THEN NULL ELSE CAST("lablackhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 17 AS pos, 'lahisphalfshare' AS col, CASE WHEN isnan(CAST("lahisphalfshare" AS DOUBLE)) THEN NULL ELSE CAST("lahisphalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 18 AS pos, 'laasianhalfshare' AS col, CASE WHEN isnan(CAST("laasianhalfshare" AS DOUBLE)) THEN NULL ELSE CAST("laasianhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 19 AS pos, 'laaianhalfshare' AS col, CASE WHEN isnan(CAST("laaianhalfshare" AS DOUBLE)) THEN NULL ELSE CAST("laaianhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 20 AS pos, 'laomultirhalfshare' AS col, CASE WHEN isnan(CAST("laomultirhalfshare" AS DOUBLE)) THEN NULL ELSE CAST("laomultirhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 21 AS pos, 'lanhopihalfshare' AS col, CASE WHEN isnan(CAST("lanhopihalfshare" AS DOUBLE)) THEN NULL ELSE CAST("lanhopihalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 22 AS pos, 'lahunvhalfshare' AS col, CASE WHEN isnan(CAST("lahunvhalfshare" AS DOUBLE)) THEN NULL ELSE CAST("lahunvhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 23 AS pos, 'lasnaphalfshare' AS col, CASE WHEN isnan(CAST("lasnaphalfshare" AS DOUBLE)) THEN NULL ELSE CAST("lasnaphalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, 24, 'is_desert', CAST(CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS DOUBLE) FROM t
),
names AS (SELECT DISTINCT pos, col FROM u),
pr AS (SELECT a.pos AS pa, b.pos AS pb, regr_count(b.v, a.v) AS n, regr_sxx(b.v, a.v) AS sxx,
              regr_syy(b.v, a.v) AS syy, regr_sxy(b.v, a.v) AS sxy
       FROM u a JOIN u b USING (CensusTract) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY a.pos, b.pos),
m AS (SELECT na.col AS a, nb.col AS b, na.pos AS pa, nb.pos AS pb,
             CASE WHEN pr.n >= 2 AND pr.sxx > 0 AND pr.syy > 0 THEN
                  CASE WHEN na.pos = nb.pos THEN 1.0 ELSE greatest(-1.0, least(1.0, pr.sxy / sqrt(pr.sxx * pr.syy))) END END AS r
      FROM names na CROSS JOIN names nb LEFT JOIN pr ON pr.pa = na.pos AND pr.pb = nb.pos)
SELECT a, b, r FROM m
