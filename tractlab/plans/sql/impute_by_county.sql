-- Gaps of lightly missing columns filled per county: median when skewness exceeds 1, else the mean.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
u AS (
SELECT CensusTract, State, County, 'Urban' AS col, CAST("Urban" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'Pop2010' AS col, CAST("Pop2010" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'OHU2010' AS col, CAST("OHU2010" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'GroupQuartersFlag' AS col, CAST("GroupQuartersFlag" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'NUMGQTRS' AS col, CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE CAST("NUMGQTRS" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'PCTGQTRS' AS col, CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE CAST("PCTGQTRS" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LILATracts_1And10' AS col, CAST("LILATracts_1And10" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LILATracts_halfAnd10' AS col, CAST("LILATracts_halfAnd10" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LILATracts_1And20' AS col, CAST("LILATracts_1And20" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LILATracts_Vehicle' AS col, CAST("LILATracts_Vehicle" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'HUNVFlag' AS col, CAST("HUNVFlag" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LowIncomeTracts' AS col, CAST("LowIncomeTracts" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'PovertyRate' AS col, CASE WHEN isnan("PovertyRate") THEN NULL ELSE CAST("PovertyRate" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'MedianFamilyIncome' AS col, CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE CAST("MedianFamilyIncome" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LA1and10' AS col, CAST("LA1and10" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LAhalfand10' AS col, CAST("LAhalfand10" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LA1and20' AS col, CAST("LA1and20" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LATracts_half' AS col, CAST("LATracts_half" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LATracts1' AS col, CAST("LATracts1" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LATracts10' AS col, CAST("LATracts10" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LATracts20' AS col, CAST("LATracts20" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LATractsVehicle_20' AS col, CAST("LATractsVehicle_20" AS DOUBLE) AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LAPOP1_10' AS col, CASE WHEN isnan("LAPOP1_10") THEN NULL ELSE CAST("LAPOP1_10" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LAPOP1_20' AS col, CASE WHEN isnan("LAPOP1_20") THEN NULL ELSE CAST("LAPOP1_20" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LALOWI1_10' AS col, CASE WHEN isnan("LALOWI1_10") THEN NULL ELSE CAST("LALOWI1_10" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'LALOWI1_20' AS col, CASE WHEN isnan("LALOWI1_20") THEN NULL ELSE CAST("LALOWI1_20" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lawhitehalfshare' AS col, CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE CAST("lawhitehalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lablackhalfshare' AS col, CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE CAST("lablackhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lahisphalfshare' AS col, CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE CAST("lahisphalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laasianhalfshare' AS col, CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE CAST("laasianhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laaianhalfshare' AS col, CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE CAST("laaianhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laomultirhalfshare' AS col, CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE CAST("laomultirhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lanhopihalfshare' AS col, CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE CAST("lanhopihalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lahunvhalfshare' AS col, CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE CAST("lahunvhalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lasnaphalfshare' AS col, CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE CAST("lasnaphalfshare" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lapop1' AS col, CASE WHEN isnan("lapop1") THEN NULL ELSE CAST("lapop1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lapop1share' AS col, CASE WHEN isnan("lapop1share") THEN NULL ELSE CAST("lapop1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lalowi1' AS col, CASE WHEN isnan("lalowi1") THEN NULL ELSE CAST("lalowi1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lalowi1share' AS col, CASE WHEN isnan("lalowi1share") THEN NULL ELSE CAST("lalowi1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lakids1' AS col, CASE WHEN isnan("lakids1") THEN NULL ELSE CAST("lakids1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lakids1share' AS col, CASE WHEN isnan("lakids1share") THEN NULL ELSE CAST("lakids1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laseniors1' AS col, CASE WHEN isnan("laseniors1") THEN NULL ELSE CAST("laseniors1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laseniors1share' AS col, CASE WHEN isnan("laseniors1share") THEN NULL ELSE CAST("laseniors1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lahunv1' AS col, CASE WHEN isnan("lahunv1") THEN NULL ELSE CAST("lahunv1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lahunv1share' AS col, CASE WHEN isnan("lahunv1share") THEN NULL ELSE CAST("lahunv1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lasnap1' AS col, CASE WHEN isnan("lasnap1") THEN NULL ELSE CAST("lasnap1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lasnap1share' AS col, CASE WHEN isnan("lasnap1share") THEN NULL ELSE CAST("lasnap1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lawhite1' AS col, CASE WHEN isnan("lawhite1") THEN NULL ELSE CAST("lawhite1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lawhite1share' AS col, CASE WHEN isnan("lawhite1share") THEN NULL ELSE CAST("lawhite1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lablack1' AS col, CASE WHEN isnan("lablack1") THEN NULL ELSE CAST("lablack1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lablack1share' AS col, CASE WHEN isnan("lablack1share") THEN NULL ELSE CAST("lablack1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laasian1' AS col, CASE WHEN isnan("laasian1") THEN NULL ELSE CAST("laasian1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laasian1share' AS col, CASE WHEN isnan("laasian1share") THEN NULL ELSE CAST("laasian1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lanhopi1' AS col, CASE WHEN isnan("lanhopi1") THEN NULL ELSE CAST("lanhopi1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lanhopi1share' AS col, CASE WHEN isnan("lanhopi1share") THEN NULL ELSE CAST("lanhopi1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laaian1' AS col, CASE WHEN isnan("laaian1") THEN NULL ELSE CAST("laaian1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laaian1share' AS col, CASE WHEN isnan("laaian1share") THEN NULL ELSE CAST("laaian1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laomultir1' AS col, CASE WHEN isnan("laomultir1") THEN NULL ELSE CAST("laomultir1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'laomultir1share' AS col, CASE WHEN isnan("laomultir1share") THEN NULL ELSE CAST("laomultir1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lahisp1' AS col, CASE WHEN isnan("lahisp1") THEN NULL ELSE CAST("lahisp1" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'lahisp1share' AS col, CASE WHEN isnan("lahisp1share") THEN NULL ELSE CAST("lahisp1share" AS DOUBLE) END AS v FROM t
UNION ALL
SELECT CensusTract, State, County, 'TractLOWI' AS col, CASE WHEN isnan("TractLOWI") THEN NULL ELSE CAST("TractLOWI" AS DOUBLE) END AS v FROM t
),
sh AS (SELECT col, avg(CASE WHEN v IS NULL THEN 1.0 ELSE 0.0 END) * 100 AS pct FROM u GROUP BY col),
tg AS (SELECT col FROM sh WHERE pct > 0 AND pct <= 30),
x AS (SELECT u.* FROM u JOIN tg USING (col)),
st AS (SELECT County, col, count(v) AS n, avg(v) AS mean, median(v) AS med, skewness(v) AS sk, var_pop(v) AS m2 FROM x WHERE County IS NOT NULL AND v IS NOT NULL GROUP BY County, col)
SELECT x.CensusTract, x.col AS "column", CASE WHEN n < 3 THEN mean WHEN m2 = 0 THEN mean WHEN sk > 1 THEN med ELSE mean END AS value FROM x JOIN st ON st.County = x.County AND st.col = x.col WHERE x.v IS NULL
