-- Type, mean, median, distinct and null counts, std and variance per column.
WITH r AS (
SELECT 'CensusTract' AS "column", 'bigint' AS type, avg(CAST("CensusTract" AS DOUBLE)) AS mean, median(CAST("CensusTract" AS DOUBLE)) AS median, count(DISTINCT CAST("CensusTract" AS DOUBLE)) AS d, count(*) FILTER (WHERE "CensusTract" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("CensusTract" AS DOUBLE)) AS std, var_samp(CAST("CensusTract" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'State', 'string', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), count(DISTINCT "State"), count(*) FILTER (WHERE "State" IS NULL), count(*), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM tract_atlas
UNION ALL
SELECT 'County', 'string', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), count(DISTINCT "County"), count(*) FILTER (WHERE "County" IS NULL), count(*), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM tract_atlas
UNION ALL
SELECT 'Urban' AS "column", 'int' AS type, avg(CAST("Urban" AS DOUBLE)) AS mean, median(CAST("Urban" AS DOUBLE)) AS median, count(DISTINCT CAST("Urban" AS DOUBLE)) AS d, count(*) FILTER (WHERE "Urban" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("Urban" AS DOUBLE)) AS std, var_samp(CAST("Urban" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'Pop2010' AS "column", 'bigint' AS type, avg(CAST("Pop2010" AS DOUBLE)) AS mean, median(CAST("Pop2010" AS DOUBLE)) AS median, count(DISTINCT CAST("Pop2010" AS DOUBLE)) AS d, count(*) FILTER (WHERE "Pop2010" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("Pop2010" AS DOUBLE)) AS std, var_samp(CAST("Pop2010" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'OHU2010' AS "column", 'bigint' AS type, avg(CAST("OHU2010" AS DOUBLE)) AS mean, median(CAST("OHU2010" AS DOUBLE)) AS median, count(DISTINCT CAST("OHU2010" AS DOUBLE)) AS d, count(*) FILTER (WHERE "OHU2010" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("OHU2010" AS DOUBLE)) AS std, var_samp(CAST("OHU2010" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'GroupQuartersFlag' AS "column", 'int' AS type, avg(CAST("GroupQuartersFlag" AS DOUBLE)) AS mean, median(CAST("GroupQuartersFlag" AS DOUBLE)) AS median, count(DISTINCT CAST("GroupQuartersFlag" AS DOUBLE)) AS d, count(*) FILTER (WHERE "GroupQuartersFlag" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("GroupQuartersFlag" AS DOUBLE)) AS std, var_samp(CAST("GroupQuartersFlag" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'NUMGQTRS' AS "column", 'double' AS type, avg(CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE CAST("NUMGQTRS" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE CAST("NUMGQTRS" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE CAST("NUMGQTRS" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "NUMGQTRS" IS NULL OR isnan("NUMGQTRS")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE CAST("NUMGQTRS" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE CAST("NUMGQTRS" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'PCTGQTRS' AS "column", 'double' AS type, avg(CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE CAST("PCTGQTRS" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE CAST("PCTGQTRS" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE CAST("PCTGQTRS" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "PCTGQTRS" IS NULL OR isnan("PCTGQTRS")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE CAST("PCTGQTRS" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE CAST("PCTGQTRS" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'LILATracts_1And10' AS "column", 'int' AS type, avg(CAST("LILATracts_1And10" AS DOUBLE)) AS mean, median(CAST("LILATracts_1And10" AS DOUBLE)) AS median, count(DISTINCT CAST("LILATracts_1And10" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LILATracts_1And10" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LILATracts_1And10" AS DOUBLE)) AS std, var_samp(CAST("LILATracts_1And10" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LILATracts_halfAnd10' AS "column", 'int' AS type, avg(CAST("LILATracts_halfAnd10" AS DOUBLE)) AS mean, median(CAST("LILATracts_halfAnd10" AS DOUBLE)) AS median, count(DISTINCT CAST("LILATracts_halfAnd10" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LILATracts_halfAnd10" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LILATracts_halfAnd10" AS DOUBLE)) AS std, var_samp(CAST("LILATracts_halfAnd10" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LILATracts_1And20' AS "column", 'int' AS type, avg(CAST("LILATracts_1And20" AS DOUBLE)) AS mean, median(CAST("LILATracts_1And20" AS DOUBLE)) AS median, count(DISTINCT CAST("LILATracts_1And20" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LILATracts_1And20" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LILATracts_1And20" AS DOUBLE)) AS std, var_samp(CAST("LILATracts_1And20" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LILATracts_Vehicle' AS "column", 'int' AS type, avg(CAST("LILATracts_Vehicle" AS DOUBLE)) AS mean, median(CAST("LILATracts_Vehicle" AS DOUBLE)) AS median, count(DISTINCT CAST("LILATracts_Vehicle" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LILATracts_Vehicle" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LILATracts_Vehicle" AS DOUBLE)) AS std, var_samp(CAST("LILATracts_Vehicle" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'HUNVFlag' AS "column", 'int' AS type, avg(CAST("HUNVFlag" AS DOUBLE)) AS mean, median(CAST("HUNVFlag" AS DOUBLE)) AS median, count(DISTINCT CAST("HUNVFlag" AS DOUBLE)) AS d, count(*) FILTER (WHERE "HUNVFlag" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("HUNVFlag" AS DOUBLE)) AS std, var_samp(CAST("HUNVFlag" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LowIncomeTracts' AS "column", 'int' AS type, avg(CAST("LowIncomeTracts" AS DOUBLE)) AS mean, median(CAST("LowIncomeTracts" AS DOUBLE)) AS median, count(DISTINCT CAST("LowIncomeTracts" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LowIncomeTracts" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LowIncomeTracts" AS DOUBLE)) AS std, var_samp(CAST("LowIncomeTracts" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'PovertyRate' AS "column", 'double' AS type, avg(CASE WHEN isnan("PovertyRate") THEN NULL ELSE CAST("PovertyRate" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("PovertyRate") THEN NULL ELSE CAST("PovertyRate" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("PovertyRate") THEN NULL ELSE CAST("PovertyRate" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "PovertyRate" IS NULL OR isnan("PovertyRate")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("PovertyRate") THEN NULL ELSE CAST("PovertyRate" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("PovertyRate") THEN NULL ELSE CAST("PovertyRate" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'MedianFamilyIncome' AS "column", 'double' AS type, avg(CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE CAST("MedianFamilyIncome" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE CAST("MedianFamilyIncome" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE CAST("MedianFamilyIncome" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "MedianFamilyIncome" IS NULL OR isnan("MedianFamilyIncome")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE CAST("MedianFamilyIncome" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE CAST("MedianFamilyIncome" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'LA1and10' AS "column", 'int' AS type, avg(CAST("LA1and10" AS DOUBLE)) AS mean, median(CAST("LA1and10" AS DOUBLE)) AS median, count(DISTINCT CAST("LA1and10" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LA1and10" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LA1and10" AS DOUBLE)) AS std, var_samp(CAST("LA1and10" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LAhalfand10' AS "column", 'int' AS type, avg(CAST("LAhalfand10" AS DOUBLE)) AS mean, median(CAST("LAhalfand10" AS DOUBLE)) AS median, count(DISTINCT CAST("LAhalfand10" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LAhalfand10" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LAhalfand10" AS DOUBLE)) AS std, var_samp(CAST("LAhalfand10" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LA1and20' AS "column", 'int' AS type, avg(CAST("LA1and20" AS DOUBLE)) AS mean, median(CAST("LA1and20" AS DOUBLE)) AS median, count(DISTINCT CAST("LA1and20" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LA1and20" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LA1and20" AS DOUBLE)) AS std, var_samp(CAST("LA1and20" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LATracts_half' AS "column", 'int' AS type, avg(CAST("LATracts_half" AS DOUBLE)) AS mean, median(CAST("LATracts_half" AS DOUBLE)) AS median, count(DISTINCT CAST("LATracts_half" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LATracts_half" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LATracts_half" AS DOUBLE)) AS std, var_samp(CAST("LATracts_half" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LATracts1' AS "column", 'int' AS type, avg(CAST("LATracts1" AS DOUBLE)) AS mean, median(CAST("LATracts1" AS DOUBLE)) AS median, count(DISTINCT CAST("LATracts1" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LATracts1" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LATracts1" AS DOUBLE)) AS std, var_samp(CAST("LATracts1" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LATracts10' AS "column", 'int' AS type, avg(CAST("LATracts10" AS DOUBLE)) AS mean, median(CAST("LATracts10" AS DOUBLE)) AS median, count(DISTINCT CAST("LATracts10" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LATracts10" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LATracts10" AS DOUBLE)) AS std, var_samp(CAST("LATracts10" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LATracts20' AS "column", 'int' AS type, avg(CAST("LATracts20" AS DOUBLE)) AS mean, median(CAST("LATracts20" AS DOUBLE)) AS median, count(DISTINCT CAST("LATracts20" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LATracts20" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LATracts20" AS DOUBLE)) AS std, var_samp(CAST("LATracts20" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LATractsVehicle_20' AS "column", 'int' AS type, avg(CAST("LATractsVehicle_20" AS DOUBLE)) AS mean, median(CAST("LATractsVehicle_20" AS DOUBLE)) AS median, count(DISTINCT CAST("LATractsVehicle_20" AS DOUBLE)) AS d, count(*) FILTER (WHERE "LATractsVehicle_20" IS NULL) AS nulls, count(*) AS n, stddev_samp(CAST("LATractsVehicle_20" AS DOUBLE)) AS std, var_samp(CAST("LATractsVehicle_20" AS DOUBLE)) AS variance FROM tract_atlas
UNION ALL
SELECT 'LAPOP1_10' AS "column", 'double' AS type, avg(CASE WHEN isnan("LAPOP1_10") THEN NULL ELSE CAST("LAPOP1_10" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("LAPOP1_10") THEN NULL ELSE CAST("LAPOP1_10" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("LAPOP1_10") THEN NULL ELSE CAST("LAPOP1_10" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "LAPOP1_10" IS NULL OR isnan("LAPOP1_10")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("LAPOP1_10") THEN NULL ELSE CAST("LAPOP1_10" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("LAPOP1_10") THEN NULL ELSE CAST("LAPOP1_10" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'LAPOP1_20' AS "column", 'double' AS type, avg(CASE WHEN isnan("LAPOP1_20") THEN NULL ELSE CAST("LAPOP1_20" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("LAPOP1_20") THEN NULL ELSE CAST("LAPOP1_20" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("LAPOP1_20") THEN NULL ELSE CAST("LAPOP1_20" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "LAPOP1_20" IS NULL OR isnan("LAPOP1_20")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("LAPOP1_20") THEN NULL ELSE CAST("LAPOP1_20" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("LAPOP1_20") THEN NULL ELSE CAST("LAPOP1_20" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'LALOWI1_10' AS "column", 'double' AS type, avg(CASE WHEN isnan("LALOWI1_10") THEN NULL ELSE CAST("LALOWI1_10" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("LALOWI1_10") THEN NULL ELSE CAST("LALOWI1_10" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("LALOWI1_10") THEN NULL ELSE CAST("LALOWI1_10" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "LALOWI1_10" IS NULL OR isnan("LALOWI1_10")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("LALOWI1_10") THEN NULL ELSE CAST("LALOWI1_10" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("LALOWI1_10") THEN NULL ELSE CAST("LALOWI1_10" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'LALOWI1_20' AS "column", 'double' AS type, avg(CASE WHEN isnan("LALOWI1_20") THEN NULL ELSE CAST("LALOWI1_20" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("LALOWI1_20") THEN NULL ELSE CAST("LALOWI1_20" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("LALOWI1_20") THEN NULL ELSE CAST("LALOWI1_20" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "LALOWI1_20" IS NULL OR isnan("LALOWI1_20")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("LALOWI1_20") THEN NULL ELSE CAST("LALOWI1_20" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("LALOWI1_20") THEN NULL ELSE CAST("LALOWI1_20" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lawhitehalfshare' AS "column", 'double' AS type, avg(CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE CAST("lawhitehalfshare" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE CAST("lawhitehalfshare" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE CAST("lawhitehalfshare" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lawhitehalfshare" IS NULL OR isnan("lawhitehalfshare")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE CAST("lawhitehalfshare" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE CAST("lawhitehalfshare" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lablackhalfshare' AS "column", 'double' AS type, avg(CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE CAST("lablackhalfshare" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE CAST("lablackhalfshare" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE CAST("lablackhalfshare" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lablackhalfshare" IS NULL OR isnan("lablackhalfshare")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE CAST("lablackhalfshare" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE CAST("lablackhalfshare" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lahisphalfshare' AS "column", 'double' AS type, avg(CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE CAST("lahisphalfshare" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE CAST("lahisphalfshare" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE CAST("lahisphalfshare" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lahisphalfshare" IS NULL OR isnan("lahisphalfshare")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE CAST("lahisphalfshare" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE CAST("lahisphalfshare" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laasianhalfshare' AS "column", 'double' AS type, avg(CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE CAST("laasianhalfshare" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE CAST("laasianhalfshare" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE CAST("laasianhalfshare" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laasianhalfshare" IS NULL OR isnan("laasianhalfshare")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE CAST("laasianhalfshare" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE CAST("laasianhalfshare" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laaianhalfshare' AS "column", 'double' AS type, avg(CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE CAST("laaianhalfshare" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE CAST("laaianhalfshare" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE CAST("laaianhalfshare" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laaianhalfshare" IS NULL OR isnan("laaianhalfshare")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE CAST("laaianhalfshare" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE CAST("laaianhalfshare" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laomultirhalfshare' AS "column", 'double' AS type, avg(CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE CAST("laomultirhalfshare" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE CAST("laomultirhalfshare" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE CAST("laomultirhalfshare" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laomultirhalfshare" IS NULL OR isnan("laomultirhalfshare")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE CAST("laomultirhalfshare" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE CAST("laomultirhalfshare" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lanhopihalfshare' AS "column", 'double' AS type, avg(CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE CAST("lanhopihalfshare" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE CAST("lanhopihalfshare" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE CAST("lanhopihalfshare" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lanhopihalfshare" IS NULL OR isnan("lanhopihalfshare")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE CAST("lanhopihalfshare" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE CAST("lanhopihalfshare" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lahunvhalfshare' AS "column", 'double' AS type, avg(CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE CAST("lahunvhalfshare" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE CAST("lahunvhalfshare" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE CAST("lahunvhalfshare" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lahunvhalfshare" IS NULL OR isnan("lahunvhalfshare")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE CAST("lahunvhalfshare" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE CAST("lahunvhalfshare" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lasnaphalfshare' AS "column", 'double' AS type, avg(CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE CAST("lasnaphalfshare" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE CAST("lasnaphalfshare" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE CAST("lasnaphalfshare" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lasnaphalfshare" IS NULL OR isnan("lasnaphalfshare")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE CAST("lasnaphalfshare" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE CAST("lasnaphalfshare" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lapop1' AS "column", 'double' AS type, avg(CASE WHEN isnan("lapop1") THEN NULL ELSE CAST("lapop1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lapop1") THEN NULL ELSE CAST("lapop1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lapop1") THEN NULL ELSE CAST("lapop1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lapop1" IS NULL OR isnan("lapop1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lapop1") THEN NULL ELSE CAST("lapop1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lapop1") THEN NULL ELSE CAST("lapop1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lapop1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("lapop1share") THEN NULL ELSE CAST("lapop1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lapop1share") THEN NULL ELSE CAST("lapop1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lapop1share") THEN NULL ELSE CAST("lapop1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lapop1share" IS NULL OR isnan("lapop1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lapop1share") THEN NULL ELSE CAST("lapop1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lapop1share") THEN NULL ELSE CAST("lapop1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lalowi1' AS "column", 'double' AS type, avg(CASE WHEN isnan("lalowi1") THEN NULL ELSE CAST("lalowi1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lalowi1") THEN NULL ELSE CAST("lalowi1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lalowi1") THEN NULL ELSE CAST("lalowi1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lalowi1" IS NULL OR isnan("lalowi1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lalowi1") THEN NULL ELSE CAST("lalowi1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lalowi1") THEN NULL ELSE CAST("lalowi1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lalowi1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("lalowi1share") THEN NULL ELSE CAST("lalowi1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lalowi1share") THEN NULL ELSE CAST("lalowi1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lalowi1share") THEN NULL ELSE CAST("lalowi1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lalowi1share" IS NULL OR isnan("lalowi1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lalowi1share") THEN NULL ELSE CAST("lalowi1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lalowi1share") THEN NULL ELSE CAST("lalowi1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lakids1' AS "column", 'double' AS type, avg(CASE WHEN isnan("lakids1") THEN NULL ELSE CAST("lakids1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lakids1") THEN NULL ELSE CAST("lakids1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lakids1") THEN NULL ELSE CAST("lakids1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lakids1" IS NULL OR isnan("lakids1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lakids1") THEN NULL ELSE CAST("lakids1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lakids1") THEN NULL ELSE CAST("lakids1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lakids1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("lakids1share") THEN NULL ELSE CAST("lakids1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lakids1share") THEN NULL ELSE CAST("lakids1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lakids1share") THEN NULL ELSE CAST("lakids1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lakids1share" IS NULL OR isnan("lakids1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lakids1share") THEN NULL ELSE CAST("lakids1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lakids1share") THEN NULL ELSE CAST("lakids1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laseniors1' AS "column", 'double' AS type, avg(CASE WHEN isnan("laseniors1") THEN NULL ELSE CAST("laseniors1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laseniors1") THEN NULL ELSE CAST("laseniors1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laseniors1") THEN NULL ELSE CAST("laseniors1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laseniors1" IS NULL OR isnan("laseniors1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laseniors1") THEN NULL ELSE CAST("laseniors1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laseniors1") THEN NULL ELSE CAST("laseniors1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laseniors1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("laseniors1share") THEN NULL ELSE CAST("laseniors1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laseniors1share") THEN NULL ELSE CAST("laseniors1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laseniors1share") THEN NULL ELSE CAST("laseniors1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laseniors1share" IS NULL OR isnan("laseniors1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laseniors1share") THEN NULL ELSE CAST("laseniors1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laseniors1share") THEN NULL ELSE CAST("laseniors1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lahunv1' AS "column", 'double' AS type, avg(CASE WHEN isnan("lahunv1") THEN NULL ELSE CAST("lahunv1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lahunv1") THEN NULL ELSE CAST("lahunv1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lahunv1") THEN NULL ELSE CAST("lahunv1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lahunv1" IS NULL OR isnan("lahunv1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lahunv1") THEN NULL ELSE CAST("lahunv1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lahunv1") THEN NULL ELSE CAST("lahunv1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lahunv1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("lahunv1share") THEN NULL ELSE CAST("lahunv1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lahunv1share") THEN NULL ELSE CAST("lahunv1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lahunv1share") THEN NULL ELSE CAST("lahunv1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lahunv1share" IS NULL OR isnan("lahunv1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lahunv1share") THEN NULL ELSE CAST("lahunv1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lahunv1share") THEN NULL ELSE CAST("lahunv1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lasnap1' AS "column", 'double' AS type, avg(CASE WHEN isnan("lasnap1") THEN NULL ELSE CAST("lasnap1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lasnap1") THEN NULL ELSE CAST("lasnap1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lasnap1") THEN NULL ELSE CAST("lasnap1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lasnap1" IS NULL OR isnan("lasnap1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lasnap1") THEN NULL ELSE CAST("lasnap1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lasnap1") THEN NULL ELSE CAST("lasnap1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lasnap1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("lasnap1share") THEN NULL ELSE CAST("lasnap1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lasnap1share") THEN NULL ELSE CAST("lasnap1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lasnap1share") THEN NULL ELSE CAST("lasnap1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lasnap1share" IS NULL OR isnan("lasnap1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lasnap1share") THEN NULL ELSE CAST("lasnap1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lasnap1share") THEN NULL ELSE CAST("lasnap1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lawhite1' AS "column", 'double' AS type, avg(CASE WHEN isnan("lawhite1") THEN NULL ELSE CAST("lawhite1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lawhite1") THEN NULL ELSE CAST("lawhite1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lawhite1") THEN NULL ELSE CAST("lawhite1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lawhite1" IS NULL OR isnan("lawhite1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lawhite1") THEN NULL ELSE CAST("lawhite1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lawhite1") THEN NULL ELSE CAST("lawhite1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lawhite1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("lawhite1share") THEN NULL ELSE CAST("lawhite1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lawhite1share") THEN NULL ELSE CAST("lawhite1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lawhite1share") THEN NULL ELSE CAST("lawhite1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lawhite1share" IS NULL OR isnan("lawhite1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lawhite1share") THEN NULL ELSE CAST("lawhite1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lawhite1share") THEN NULL ELSE CAST("lawhite1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lablack1' AS "column", 'double' AS type, avg(CASE WHEN isnan("lablack1") THEN NULL ELSE CAST("lablack1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lablack1") THEN NULL ELSE CAST("lablack1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lablack1") THEN NULL ELSE CAST("lablack1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lablack1" IS NULL OR isnan("lablack1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lablack1") THEN NULL ELSE CAST("lablack1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lablack1") THEN NULL ELSE CAST("lablack1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lablack1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("lablack1share") THEN NULL ELSE CAST("lablack1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lablack1share") THEN NULL ELSE CAST("lablack1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lablack1share") THEN NULL ELSE CAST("lablack1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lablack1share" IS NULL OR isnan("lablack1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lablack1share") THEN NULL ELSE CAST("lablack1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lablack1share") THEN NULL ELSE CAST("lablack1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laasian1' AS "column", 'double' AS type, avg(CASE WHEN isnan("laasian1") THEN NULL ELSE CAST("laasian1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laasian1") THEN NULL ELSE CAST("laasian1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laasian1") THEN NULL ELSE CAST("laasian1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laasian1" IS NULL OR isnan("laasian1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laasian1") THEN NULL ELSE CAST("laasian1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laasian1") THEN NULL ELSE CAST("laasian1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laasian1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("laasian1share") THEN NULL ELSE CAST("laasian1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laasian1share") THEN NULL ELSE CAST("laasian1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laasian1share") THEN NULL ELSE CAST("laasian1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laasian1share" IS NULL OR isnan("laasian1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laasian1share") THEN NULL ELSE CAST("laasian1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laasian1share") THEN NULL ELSE CAST("laasian1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lanhopi1' AS "column", 'double' AS type, avg(CASE WHEN isnan("lanhopi1") THEN NULL ELSE CAST("lanhopi1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lanhopi1") THEN NULL ELSE CAST("lanhopi1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lanhopi1") THEN NULL ELSE CAST("lanhopi1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lanhopi1" IS NULL OR isnan("lanhopi1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lanhopi1") THEN NULL ELSE CAST("lanhopi1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lanhopi1") THEN NULL ELSE CAST("lanhopi1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lanhopi1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("lanhopi1share") THEN NULL ELSE CAST("lanhopi1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lanhopi1share") THEN NULL ELSE CAST("lanhopi1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lanhopi1share") THEN NULL ELSE CAST("lanhopi1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lanhopi1share" IS NULL OR isnan("lanhopi1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lanhopi1share") THEN NULL ELSE CAST("lanhopi1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lanhopi1share") THEN NULL ELSE CAST("lanhopi1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laaian1' AS "column", 'double' AS type, avg(CASE WHEN isnan("laaian1") THEN NULL ELSE CAST("laaian1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laaian1") THEN NULL ELSE CAST("laaian1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laaian1") THEN NULL ELSE CAST("laaian1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laaian1" IS NULL OR isnan("laaian1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laaian1") THEN NULL ELSE CAST("laaian1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laaian1") THEN NULL ELSE CAST("laaian1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laaian1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("laaian1share") THEN NULL ELSE CAST("laaian1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laaian1share") THEN NULL ELSE CAST("laaian1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laaian1share") THEN NULL ELSE CAST("laaian1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laaian1share" IS NULL OR isnan("laaian1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laaian1share") THEN NULL ELSE CAST("laaian1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laaian1share") THEN NULL ELSE CAST("laaian1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laomultir1' AS "column", 'double' AS type, avg(CASE WHEN isnan("laomultir1") THEN NULL ELSE CAST("laomultir1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laomultir1") THEN NULL ELSE CAST("laomultir1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laomultir1") THEN NULL ELSE CAST("laomultir1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laomultir1" IS NULL OR isnan("laomultir1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laomultir1") THEN NULL ELSE CAST("laomultir1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laomultir1") THEN NULL ELSE CAST("laomultir1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'laomultir1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("laomultir1share") THEN NULL ELSE CAST("laomultir1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("laomultir1share") THEN NULL ELSE CAST("laomultir1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("laomultir1share") THEN NULL ELSE CAST("laomultir1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "laomultir1share" IS NULL OR isnan("laomultir1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("laomultir1share") THEN NULL ELSE CAST("laomultir1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("laomultir1share") THEN NULL ELSE CAST("laomultir1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lahisp1' AS "column", 'double' AS type, avg(CASE WHEN isnan("lahisp1") THEN NULL ELSE CAST("lahisp1" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lahisp1") THEN NULL ELSE CAST("lahisp1" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lahisp1") THEN NULL ELSE CAST("lahisp1" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lahisp1" IS NULL OR isnan("lahisp1")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lahisp1") THEN NULL ELSE CAST("lahisp1" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lahisp1") THEN NULL ELSE CAST("lahisp1" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'lahisp1share' AS "column", 'double' AS type, avg(CASE WHEN isnan("lahisp1share") THEN NULL ELSE CAST("lahisp1share" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("lahisp1share") THEN NULL ELSE CAST("lahisp1share" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("lahisp1share") THEN NULL ELSE CAST("lahisp1share" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "lahisp1share" IS NULL OR isnan("lahisp1share")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("lahisp1share") THEN NULL ELSE CAST("lahisp1share" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("lahisp1share") THEN NULL ELSE CAST("lahisp1share" AS DOUBLE) END) AS variance FROM tract_atlas
UNION ALL
SELECT 'TractLOWI' AS "column", 'double' AS type, avg(CASE WHEN isnan("TractLOWI") THEN NULL ELSE CAST("TractLOWI" AS DOUBLE) END) AS mean, median(CASE WHEN isnan("TractLOWI") THEN NULL ELSE CAST("TractLOWI" AS DOUBLE) END) AS median, count(DISTINCT CASE WHEN isnan("TractLOWI") THEN NULL ELSE CAST("TractLOWI" AS DOUBLE) END) AS d, count(*) FILTER (WHERE "TractLOWI" IS NULL OR isnan("TractLOWI")) AS nulls, count(*) AS n, stddev_samp(CASE WHEN isnan("TractLOWI") THEN NULL ELSE CAST("TractLOWI" AS DOUBLE) END) AS std, var_samp(CASE WHEN isnan("TractLOWI") THEN NULL ELSE CAST("TractLOWI" AS DOUBLE) END) AS variance FROM tract_atlas
)
SELECT "column", type, mean, median, CAST(d AS BIGINT) AS "distinct", CAST(nulls AS BIGINT) AS nulls, nulls * 100.0 / n AS null_pct, std, variance FROM r
