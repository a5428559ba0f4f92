-- Binary, continuous or neither for each numeric column.
WITH r AS (
SELECT 'CensusTract' AS "column", count(DISTINCT CAST("CensusTract" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'Urban' AS "column", count(DISTINCT CAST("Urban" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'Pop2010' AS "column", count(DISTINCT CAST("Pop2010" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'OHU2010' AS "column", count(DISTINCT CAST("OHU2010" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'GroupQuartersFlag' AS "column", count(DISTINCT CAST("GroupQuartersFlag" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'NUMGQTRS' AS "column", count(DISTINCT CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE CAST("NUMGQTRS" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'PCTGQTRS' AS "column", count(DISTINCT CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE CAST("PCTGQTRS" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'LILATracts_1And10' AS "column", count(DISTINCT CAST("LILATracts_1And10" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LILATracts_halfAnd10' AS "column", count(DISTINCT CAST("LILATracts_halfAnd10" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LILATracts_1And20' AS "column", count(DISTINCT CAST("LILATracts_1And20" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LILATracts_Vehicle' AS "column", count(DISTINCT CAST("LILATracts_Vehicle" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'HUNVFlag' AS "column", count(DISTINCT CAST("HUNVFlag" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LowIncomeTracts' AS "column", count(DISTINCT CAST("LowIncomeTracts" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'PovertyRate' AS "column", count(DISTINCT CASE WHEN isnan("PovertyRate") THEN NULL ELSE CAST("PovertyRate" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'MedianFamilyIncome' AS "column", count(DISTINCT CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE CAST("MedianFamilyIncome" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'LA1and10' AS "column", count(DISTINCT CAST("LA1and10" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LAhalfand10' AS "column", count(DISTINCT CAST("LAhalfand10" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LA1and20' AS "column", count(DISTINCT CAST("LA1and20" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LATracts_half' AS "column", count(DISTINCT CAST("LATracts_half" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LATracts1' AS "column", count(DISTINCT CAST("LATracts1" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LATracts10' AS "column", count(DISTINCT CAST("LATracts10" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LATracts20' AS "column", count(DISTINCT CAST("LATracts20" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LATractsVehicle_20' AS "column", count(DISTINCT CAST("LATractsVehicle_20" AS DOUBLE)) AS d FROM tract_atlas
UNION ALL
SELECT 'LAPOP1_10' AS "column", count(DISTINCT CASE WHEN isnan("LAPOP1_10") THEN NULL ELSE CAST("LAPOP1_10" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'LAPOP1_20' AS "column", count(DISTINCT CASE WHEN isnan("LAPOP1_20") THEN NULL ELSE CAST("LAPOP1_20" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'LALOWI1_10' AS "column", count(DISTINCT CASE WHEN isnan("LALOWI1_10") THEN NULL ELSE CAST("LALOWI1_10" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'LALOWI1_20' AS "column", count(DISTINCT CASE WHEN isnan("LALOWI1_20") THEN NULL ELSE CAST("LALOWI1_20" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lawhitehalfshare' AS "column", count(DISTINCT CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE CAST("lawhitehalfshare" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lablackhalfshare' AS "column", count(DISTINCT CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE CAST("lablackhalfshare" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lahisphalfshare' AS "column", count(DISTINCT CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE CAST("lahisphalfshare" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laasianhalfshare' AS "column", count(DISTINCT CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE CAST("laasianhalfshare" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laaianhalfshare' AS "column", count(DISTINCT CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE CAST("laaianhalfshare" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laomultirhalfshare' AS "column", count(DISTINCT CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE CAST("laomultirhalfshare" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lanhopihalfshare' AS "column", count(DISTINCT CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE CAST("lanhopihalfshare" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lahunvhalfshare' AS "column", count(DISTINCT CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE CAST("lahunvhalfshare" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lasnaphalfshare' AS "column", count(DISTINCT CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE CAST("lasnaphalfshare" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lapop1' AS "column", count(DISTINCT CASE WHEN isnan("lapop1") THEN NULL ELSE CAST("lapop1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lapop1share' AS "column", count(DISTINCT CASE WHEN isnan("lapop1share") THEN NULL ELSE CAST("lapop1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lalowi1' AS "column", count(DISTINCT CASE WHEN isnan("lalowi1") THEN NULL ELSE CAST("lalowi1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lalowi1share' AS "column", count(DISTINCT CASE WHEN isnan("lalowi1share") THEN NULL ELSE CAST("lalowi1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lakids1' AS "column", count(DISTINCT CASE WHEN isnan("lakids1") THEN NULL ELSE CAST("lakids1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lakids1share' AS "column", count(DISTINCT CASE WHEN isnan("lakids1share") THEN NULL ELSE CAST("lakids1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laseniors1' AS "column", count(DISTINCT CASE WHEN isnan("laseniors1") THEN NULL ELSE CAST("laseniors1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laseniors1share' AS "column", count(DISTINCT CASE WHEN isnan("laseniors1share") THEN NULL ELSE CAST("laseniors1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lahunv1' AS "column", count(DISTINCT CASE WHEN isnan("lahunv1") THEN NULL ELSE CAST("lahunv1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lahunv1share' AS "column", count(DISTINCT CASE WHEN isnan("lahunv1share") THEN NULL ELSE CAST("lahunv1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lasnap1' AS "column", count(DISTINCT CASE WHEN isnan("lasnap1") THEN NULL ELSE CAST("lasnap1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lasnap1share' AS "column", count(DISTINCT CASE WHEN isnan("lasnap1share") THEN NULL ELSE CAST("lasnap1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lawhite1' AS "column", count(DISTINCT CASE WHEN isnan("lawhite1") THEN NULL ELSE CAST("lawhite1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lawhite1share' AS "column", count(DISTINCT CASE WHEN isnan("lawhite1share") THEN NULL ELSE CAST("lawhite1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lablack1' AS "column", count(DISTINCT CASE WHEN isnan("lablack1") THEN NULL ELSE CAST("lablack1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lablack1share' AS "column", count(DISTINCT CASE WHEN isnan("lablack1share") THEN NULL ELSE CAST("lablack1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laasian1' AS "column", count(DISTINCT CASE WHEN isnan("laasian1") THEN NULL ELSE CAST("laasian1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laasian1share' AS "column", count(DISTINCT CASE WHEN isnan("laasian1share") THEN NULL ELSE CAST("laasian1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lanhopi1' AS "column", count(DISTINCT CASE WHEN isnan("lanhopi1") THEN NULL ELSE CAST("lanhopi1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lanhopi1share' AS "column", count(DISTINCT CASE WHEN isnan("lanhopi1share") THEN NULL ELSE CAST("lanhopi1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laaian1' AS "column", count(DISTINCT CASE WHEN isnan("laaian1") THEN NULL ELSE CAST("laaian1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laaian1share' AS "column", count(DISTINCT CASE WHEN isnan("laaian1share") THEN NULL ELSE CAST("laaian1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laomultir1' AS "column", count(DISTINCT CASE WHEN isnan("laomultir1") THEN NULL ELSE CAST("laomultir1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'laomultir1share' AS "column", count(DISTINCT CASE WHEN isnan("laomultir1share") THEN NULL ELSE CAST("laomultir1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lahisp1' AS "column", count(DISTINCT CASE WHEN isnan("lahisp1") THEN NULL ELSE CAST("lahisp1" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'lahisp1share' AS "column", count(DISTINCT CASE WHEN isnan("lahisp1share") THEN NULL ELSE CAST("lahisp1share" AS DOUBLE) END) AS d FROM tract_atlas
UNION ALL
SELECT 'TractLOWI' AS "column", count(DISTINCT CASE WHEN isnan("TractLOWI") THEN NULL ELSE CAST("TractLOWI" AS DOUBLE) END) AS d FROM tract_atlas
)
SELECT "column", CAST(d AS BIGINT) AS distinct_values, CASE WHEN d = 2 THEN 'binary' WHEN d >= 3 THEN 'continuous' ELSE 'neither' END AS kind FROM r
