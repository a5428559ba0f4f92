-- Tract values beyond their column's whiskers.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
u AS (
SELECT CensusTract, 'Urban' AS "column", CAST("Urban" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'Pop2010' AS "column", CAST("Pop2010" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'OHU2010' AS "column", CAST("OHU2010" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'GroupQuartersFlag' AS "column", CAST("GroupQuartersFlag" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'NUMGQTRS' AS "column", CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE CAST("NUMGQTRS" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'PCTGQTRS' AS "column", CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE CAST("PCTGQTRS" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'LILATracts_1And10' AS "column", CAST("LILATracts_1And10" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LILATracts_halfAnd10' AS "column", CAST("LILATracts_halfAnd10" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LILATracts_1And20' AS "column", CAST("LILATracts_1And20" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LILATracts_Vehicle' AS "column", CAST("LILATracts_Vehicle" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'HUNVFlag' AS "column", CAST("HUNVFlag" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LowIncomeTracts' AS "column", CAST("LowIncomeTracts" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'PovertyRate' AS "column", CASE WHEN isnan("PovertyRate") THEN NULL ELSE CAST("PovertyRate" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'MedianFamilyIncome' AS "column", CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE CAST("MedianFamilyIncome" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'LA1and10' AS "column", CAST("LA1and10" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LAhalfand10' AS "column", CAST("LAhalfand10" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LA1and20' AS "column", CAST("LA1and20" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LATracts_half' AS "column", CAST("LATracts_half" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LATracts1' AS "column", CAST("LATracts1" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LATracts10' AS "column", CAST("LATracts10" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LATracts20' AS "column", CAST("LATracts20" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LATractsVehicle_20' AS "column", CAST("LATractsVehicle_20" AS DOUBLE) AS value FROM t
UNION ALL
SELECT CensusTract, 'LAPOP1_10' AS "column", CASE WHEN isnan("LAPOP1_10") THEN NULL ELSE CAST("LAPOP1_10" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'LAPOP1_20' AS "column", CASE WHEN isnan("LAPOP1_20") THEN NULL ELSE CAST("LAPOP1_20" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'LALOWI1_10' AS "column", CASE WHEN isnan("LALOWI1_10") THEN NULL ELSE CAST("LALOWI1_10" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'LALOWI1_20' AS "column", CASE WHEN isnan("LALOWI1_20") THEN NULL ELSE CAST("LALOWI1_20" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lawhitehalfshare' AS "column", CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE CAST("lawhitehalfshare" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lablackhalfshare' AS "column", CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE CAST("lablackhalfshare" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lahisphalfshare' AS "column", CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE CAST("lahisphalfshare" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laasianhalfshare' AS "column", CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE CAST("laasianhalfshare" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laaianhalfshare' AS "column", CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE CAST("laaianhalfshare" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laomultirhalfshare' AS "column", CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE CAST("laomultirhalfshare" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lanhopihalfshare' AS "column", CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE CAST("lanhopihalfshare" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lahunvhalfshare' AS "column", CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE CAST("lahunvhalfshare" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lasnaphalfshare' AS "column", CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE CAST("lasnaphalfshare" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lapop1' AS "column", CASE WHEN isnan("lapop1") THEN NULL ELSE CAST("lapop1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lapop1share' AS "column", CASE WHEN isnan("lapop1share") THEN NULL ELSE CAST("lapop1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lalowi1' AS "column", CASE WHEN isnan("lalowi1") THEN NULL ELSE CAST("lalowi1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lalowi1share' AS "column", CASE WHEN isnan("lalowi1share") THEN NULL ELSE CAST("lalowi1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lakids1' AS "column", CASE WHEN isnan("lakids1") THEN NULL ELSE CAST("lakids1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lakids1share' AS "column", CASE WHEN isnan("lakids1share") THEN NULL ELSE CAST("lakids1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laseniors1' AS "column", CASE WHEN isnan("laseniors1") THEN NULL ELSE CAST("laseniors1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laseniors1share' AS "column", CASE WHEN isnan("laseniors1share") THEN NULL ELSE CAST("laseniors1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lahunv1' AS "column", CASE WHEN isnan("lahunv1") THEN NULL ELSE CAST("lahunv1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lahunv1share' AS "column", CASE WHEN isnan("lahunv1share") THEN NULL ELSE CAST("lahunv1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lasnap1' AS "column", CASE WHEN isnan("lasnap1") THEN NULL ELSE CAST("lasnap1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lasnap1share' AS "column", CASE WHEN isnan("lasnap1share") THEN NULL ELSE CAST("lasnap1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lawhite1' AS "column", CASE WHEN isnan("lawhite1") THEN NULL ELSE CAST("lawhite1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lawhite1share' AS "column", CASE WHEN isnan("lawhite1share") THEN NULL ELSE CAST("lawhite1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lablack1' AS "column", CASE WHEN isnan("lablack1") THEN NULL ELSE CAST("lablack1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lablack1share' AS "column", CASE WHEN isnan("lablack1share") THEN NULL ELSE CAST("lablack1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laasian1' AS "column", CASE WHEN isnan("laasian1") THEN NULL ELSE CAST("laasian1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laasian1share' AS "column", CASE WHEN isnan("laasian1share") THEN NULL ELSE CAST("laasian1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lanhopi1' AS "column", CASE WHEN isnan("lanhopi1") THEN NULL ELSE CAST("lanhopi1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lanhopi1share' AS "column", CASE WHEN isnan("lanhopi1share") THEN NULL ELSE CAST("lanhopi1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laaian1' AS "column", CASE WHEN isnan("laaian1") THEN NULL ELSE CAST("laaian1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laaian1share' AS "column", CASE WHEN isnan("laaian1share") THEN NULL ELSE CAST("laaian1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laomultir1' AS "column", CASE WHEN isnan("laomultir1") THEN NULL ELSE CAST("laomultir1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'laomultir1share' AS "column", CASE WHEN isnan("laomultir1share") THEN NULL ELSE CAST("laomultir1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lahisp1' AS "column", CASE WHEN isnan("lahisp1") THEN NULL ELSE CAST("lahisp1" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'lahisp1share' AS "column", CASE WHEN isnan("lahisp1share") THEN NULL ELSE CAST("lahisp1share" AS DOUBLE) END AS value FROM t
UNION ALL
SELECT CensusTract, 'TractLOWI' AS "column", CASE WHEN isnan("TractLOWI") THEN NULL ELSE CAST("TractLOWI" AS DOUBLE) END AS value FROM t
),
v AS (SELECT * FROM u WHERE value IS NOT NULL),
q AS (SELECT "column", count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY "column"),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
names AS (
SELECT 'Urban' AS "column"
UNION ALL
SELECT 'Pop2010' AS "column"
UNION ALL
SELECT 'OHU2010' AS "column"
UNION ALL
SELECT 'GroupQuartersFlag' AS "column"
UNION ALL
SELECT 'NUMGQTRS' AS "column"
UNION ALL
SELECT 'PCTGQTRS' AS "column"
UNION ALL
SELECT 'LILATracts_1And10' AS "column"
UNION ALL
SELECT 'LILATracts_halfAnd10' AS "column"
UNION ALL
SELECT 'LILATracts_1And20' AS "column"
UNION ALL
SELECT 'LILATracts_Vehicle' AS "column"
UNION ALL
SELECT 'HUNVFlag' AS "column"
UNION ALL
SELECT 'LowIncomeTracts' AS "column"
UNION ALL
SELECT 'PovertyRate' AS "column"
UNION ALL
SELECT 'MedianFamilyIncome' AS "column"
UNION ALL
SELECT 'LA1and10' AS "column"
UNION ALL
SELECT 'LAhalfand10' AS "column"
UNION ALL
SELECT 'LA1and20' AS "column"
UNION ALL
SELECT 'LATracts_half' AS "column"
UNION ALL
SELECT 'LATracts1' AS "column"
UNION ALL
SELECT 'LATracts10' AS "column"
UNION ALL
SELECT 'LATracts20' AS "column"
UNION ALL
SELECT 'LATractsVehicle_20' AS "column"
UNION ALL
SELECT 'LAPOP1_10' AS "column"
UNION ALL
SELECT 'LAPOP1_20' AS "column"
UNION ALL
SELECT 'LALOWI1_10' AS "column"
UNION ALL
SELECT 'LALOWI1_20' AS "column"
UNION ALL
SELECT 'lawhitehalfshare' AS "column"
UNION ALL
SELECT 'lablackhalfshare' AS "column"
UNION ALL
SELECT 'lahisphalfshare' AS "column"
UNION ALL
SELECT 'laasianhalfshare' AS "column"
UNION ALL
SELECT 'laaianhalfshare' AS "column"
UNION ALL
SELECT 'laomultirhalfshare' AS "column"
UNION ALL
SELECT 'lanhopihalfshare' AS "column"
UNION ALL
SELECT 'lahunvhalfshare' AS "column"
UNION ALL
SELECT 'lasnaphalfshare' AS "column"
UNION ALL
SELECT 'lapop1' AS "column"
UNION ALL
SELECT 'lapop1share' AS "column"
UNION ALL
SELECT 'lalowi1' AS "column"
UNION ALL
SELECT 'lalowi1share' AS "column"
UNION ALL
SELECT 'lakids1' AS "column"
UNION ALL
SELECT 'lakids1share' AS "column"
UNION ALL
SELECT 'laseniors1' AS "column"
UNION ALL
SELECT 'laseniors1share' AS "column"
UNION ALL
SELECT 'lahunv1' AS "column"
UNION ALL
SELECT 'lahunv1share' AS "column"
UNION ALL
SELECT 'lasnap1' AS "column"
UNION ALL
SELECT 'lasnap1share' AS "column"
UNION ALL
SELECT 'lawhite1' AS "column"
UNION ALL
SELECT 'lawhite1share' AS "column"
UNION ALL
SELECT 'lablack1' AS "column"
UNION ALL
SELECT 'lablack1share' AS "column"
UNION ALL
SELECT 'laasian1' AS "column"
UNION ALL
SELECT 'laasian1share' AS "column"
UNION ALL
SELECT 'lanhopi1' AS "column"
UNION ALL
SELECT 'lanhopi1share' AS "column"
UNION ALL
SELECT 'laaian1' AS "column"
UNION ALL
SELECT 'laaian1share' AS "column"
UNION ALL
SELECT 'laomultir1' AS "column"
UNION ALL
SELECT 'laomultir1share' AS "column"
UNION ALL
SELECT 'lahisp1' AS "column"
UNION ALL
SELECT 'lahisp1share' AS "column"
UNION ALL
SELECT 'TractLOWI' AS "column"
)
SELECT v.CensusTract, v."column", v.value FROM v JOIN f ON v."column" = f."column" WHERE v.value < f.lo OR v.value > f.hi
