-- Columns more than 30 percent missing.
WITH r AS (
SELECT 'CensusTract' AS "column", count(*) FILTER (WHERE "CensusTract" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'State' AS "column", count(*) FILTER (WHERE "State" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'County' AS "column", count(*) FILTER (WHERE "County" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'Urban' AS "column", count(*) FILTER (WHERE "Urban" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'Pop2010' AS "column", count(*) FILTER (WHERE "Pop2010" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'OHU2010' AS "column", count(*) FILTER (WHERE "OHU2010" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'GroupQuartersFlag' AS "column", count(*) FILTER (WHERE "GroupQuartersFlag" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'NUMGQTRS' AS "column", count(*) FILTER (WHERE "NUMGQTRS" IS NULL OR isnan("NUMGQTRS")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'PCTGQTRS' AS "column", count(*) FILTER (WHERE "PCTGQTRS" IS NULL OR isnan("PCTGQTRS")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LILATracts_1And10' AS "column", count(*) FILTER (WHERE "LILATracts_1And10" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LILATracts_halfAnd10' AS "column", count(*) FILTER (WHERE "LILATracts_halfAnd10" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LILATracts_1And20' AS "column", count(*) FILTER (WHERE "LILATracts_1And20" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LILATracts_Vehicle' AS "column", count(*) FILTER (WHERE "LILATracts_Vehicle" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'HUNVFlag' AS "column", count(*) FILTER (WHERE "HUNVFlag" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LowIncomeTracts' AS "column", count(*) FILTER (WHERE "LowIncomeTracts" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'PovertyRate' AS "column", count(*) FILTER (WHERE "PovertyRate" IS NULL OR isnan("PovertyRate")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'MedianFamilyIncome' AS "column", count(*) FILTER (WHERE "MedianFamilyIncome" IS NULL OR isnan("MedianFamilyIncome")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LA1and10' AS "column", count(*) FILTER (WHERE "LA1and10" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LAhalfand10' AS "column", count(*) FILTER (WHERE "LAhalfand10" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LA1and20' AS "column", count(*) FILTER (WHERE "LA1and20" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LATracts_half' AS "column", count(*) FILTER (WHERE "LATracts_half" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LATracts1' AS "column", count(*) FILTER (WHERE "LATracts1" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LATracts10' AS "column", count(*) FILTER (WHERE "LATracts10" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LATracts20' AS "column", count(*) FILTER (WHERE "LATracts20" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LATractsVehicle_20' AS "column", count(*) FILTER (WHERE "LATractsVehicle_20" IS NULL) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LAPOP1_10' AS "column", count(*) FILTER (WHERE "LAPOP1_10" IS NULL OR isnan("LAPOP1_10")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LAPOP1_20' AS "column", count(*) FILTER (WHERE "LAPOP1_20" IS NULL OR isnan("LAPOP1_20")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LALOWI1_10' AS "column", count(*) FILTER (WHERE "LALOWI1_10" IS NULL OR isnan("LALOWI1_10")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'LALOWI1_20' AS "column", count(*) FILTER (WHERE "LALOWI1_20" IS NULL OR isnan("LALOWI1_20")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lawhitehalfshare' AS "column", count(*) FILTER (WHERE "lawhitehalfshare" IS NULL OR isnan("lawhitehalfshare")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lablackhalfshare' AS "column", count(*) FILTER (WHERE "lablackhalfshare" IS NULL OR isnan("lablackhalfshare")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lahisphalfshare' AS "column", count(*) FILTER (WHERE "lahisphalfshare" IS NULL OR isnan("lahisphalfshare")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laasianhalfshare' AS "column", count(*) FILTER (WHERE "laasianhalfshare" IS NULL OR isnan("laasianhalfshare")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laaianhalfshare' AS "column", count(*) FILTER (WHERE "laaianhalfshare" IS NULL OR isnan("laaianhalfshare")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laomultirhalfshare' AS "column", count(*) FILTER (WHERE "laomultirhalfshare" IS NULL OR isnan("laomultirhalfshare")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lanhopihalfshare' AS "column", count(*) FILTER (WHERE "lanhopihalfshare" IS NULL OR isnan("lanhopihalfshare")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lahunvhalfshare' AS "column", count(*) FILTER (WHERE "lahunvhalfshare" IS NULL OR isnan("lahunvhalfshare")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lasnaphalfshare' AS "column", count(*) FILTER (WHERE "lasnaphalfshare" IS NULL OR isnan("lasnaphalfshare")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lapop1' AS "column", count(*) FILTER (WHERE "lapop1" IS NULL OR isnan("lapop1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lapop1share' AS "column", count(*) FILTER (WHERE "lapop1share" IS NULL OR isnan("lapop1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lalowi1' AS "column", count(*) FILTER (WHERE "lalowi1" IS NULL OR isnan("lalowi1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lalowi1share' AS "column", count(*) FILTER (WHERE "lalowi1share" IS NULL OR isnan("lalowi1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lakids1' AS "column", count(*) FILTER (WHERE "lakids1" IS NULL OR isnan("lakids1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lakids1share' AS "column", count(*) FILTER (WHERE "lakids1share" IS NULL OR isnan("lakids1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laseniors1' AS "column", count(*) FILTER (WHERE "laseniors1" IS NULL OR isnan("laseniors1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laseniors1share' AS "column", count(*) FILTER (WHERE "laseniors1share" IS NULL OR isnan("laseniors1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lahunv1' AS "column", count(*) FILTER (WHERE "lahunv1" IS NULL OR isnan("lahunv1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lahunv1share' AS "column", count(*) FILTER (WHERE "lahunv1share" IS NULL OR isnan("lahunv1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lasnap1' AS "column", count(*) FILTER (WHERE "lasnap1" IS NULL OR isnan("lasnap1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lasnap1share' AS "column", count(*) FILTER (WHERE "lasnap1share" IS NULL OR isnan("lasnap1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lawhite1' AS "column", count(*) FILTER (WHERE "lawhite1" IS NULL OR isnan("lawhite1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lawhite1share' AS "column", count(*) FILTER (WHERE "lawhite1share" IS NULL OR isnan("lawhite1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lablack1' AS "column", count(*) FILTER (WHERE "lablack1" IS NULL OR isnan("lablack1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lablack1share' AS "column", count(*) FILTER (WHERE "lablack1share" IS NULL OR isnan("lablack1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laasian1' AS "column", count(*) FILTER (WHERE "laasian1" IS NULL OR isnan("laasian1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laasian1share' AS "column", count(*) FILTER (WHERE "laasian1share" IS NULL OR isnan("laasian1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lanhopi1' AS "column", count(*) FILTER (WHERE "lanhopi1" IS NULL OR isnan("lanhopi1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lanhopi1share' AS "column", count(*) FILTER (WHERE "lanhopi1share" IS NULL OR isnan("lanhopi1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laaian1' AS "column", count(*) FILTER (WHERE "laaian1" IS NULL OR isnan("laaian1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laaian1share' AS "column", count(*) FILTER (WHERE "laaian1share" IS NULL OR isnan("laaian1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laomultir1' AS "column", count(*) FILTER (WHERE "laomultir1" IS NULL OR isnan("laomultir1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'laomultir1share' AS "column", count(*) FILTER (WHERE "laomultir1share" IS NULL OR isnan("laomultir1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lahisp1' AS "column", count(*) FILTER (WHERE "lahisp1" IS NULL OR isnan("lahisp1")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'lahisp1share' AS "column", count(*) FILTER (WHERE "lahisp1share" IS NULL OR isnan("lahisp1share")) AS missing, count(*) AS n FROM tract_atlas
UNION ALL
SELECT 'TractLOWI' AS "column", count(*) FILTER (WHERE "TractLOWI" IS NULL OR isnan("TractLOWI")) AS missing, count(*) AS n FROM tract_atlas
)
SELECT "column", missing * 100.0 / n AS missing_pct FROM r WHERE missing * 100.0 / n > 30
