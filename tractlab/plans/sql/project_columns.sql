-- Labelled distinct tracts without the one-mile and redundant access columns.
WITH t AS (SELECT DISTINCT * FROM tract_atlas)
SELECT "CensusTract", "State", "County", "Urban", "Pop2010", "OHU2010", "GroupQuartersFlag", CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE "NUMGQTRS" END AS "NUMGQTRS", CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE "PCTGQTRS" END AS "PCTGQTRS", "LILATracts_halfAnd10", "LILATracts_Vehicle", "HUNVFlag", "LowIncomeTracts", CASE WHEN isnan("PovertyRate") THEN NULL ELSE "PovertyRate" END AS "PovertyRate", CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE "MedianFamilyIncome" END AS "MedianFamilyIncome", "LAhalfand10", "LATracts_half", "LATractsVehicle_20", CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE "lawhitehalfshare" END AS "lawhitehalfshare", CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE "lablackhalfshare" END AS "lablackhalfshare", CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE "lahisphalfshare" END AS "lahisphalfshare", CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE "laasianhalfshare" END AS "laasianhalfshare", CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE "laaianhalfshare" END AS "laaianhalfshare", CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE "laomultirhalfshare" END AS "laomultirhalfshare", CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE "lanhopihalfshare" END AS "lanhopihalfshare", CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE "lahunvhalfshare" END AS "lahunvhalfshare", CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE "lasnaphalfshare" END AS "lasnaphalfshare", CAST(CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS INTEGER) AS is_desert FROM t
