-- Row count and, per column, position, type and non-null count.
SELECT "column", CAST(position AS INTEGER) AS position, type, CAST(non_null AS BIGINT) AS non_null, CAST(rows AS BIGINT) AS rows FROM (
SELECT 'CensusTract' AS "column", 1 AS position, 'bigint' AS type, count(*) FILTER (WHERE NOT ("CensusTract" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'State' AS "column", 2 AS position, 'string' AS type, count(*) FILTER (WHERE NOT ("State" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'County' AS "column", 3 AS position, 'string' AS type, count(*) FILTER (WHERE NOT ("County" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'Urban' AS "column", 4 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("Urban" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'Pop2010' AS "column", 5 AS position, 'bigint' AS type, count(*) FILTER (WHERE NOT ("Pop2010" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'OHU2010' AS "column", 6 AS position, 'bigint' AS type, count(*) FILTER (WHERE NOT ("OHU2010" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'GroupQuartersFlag' AS "column", 7 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("GroupQuartersFlag" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'NUMGQTRS' AS "column", 8 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("NUMGQTRS" IS NULL OR isnan("NUMGQTRS"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'PCTGQTRS' AS "column", 9 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("PCTGQTRS" IS NULL OR isnan("PCTGQTRS"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LILATracts_1And10' AS "column", 10 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LILATracts_1And10" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LILATracts_halfAnd10' AS "column", 11 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LILATracts_halfAnd10" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LILATracts_1And20' AS "column", 12 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LILATracts_1And20" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LILATracts_Vehicle' AS "column", 13 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LILATracts_Vehicle" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'HUNVFlag' AS "column", 14 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("HUNVFlag" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LowIncomeTracts' AS "column", 15 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LowIncomeTracts" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'PovertyRate' AS "column", 16 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("PovertyRate" IS NULL OR isnan("PovertyRate"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'MedianFamilyIncome' AS "column", 17 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("MedianFamilyIncome" IS NULL OR isnan("MedianFamilyIncome"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LA1and10' AS "column", 18 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LA1and10" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LAhalfand10' AS "column", 19 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LAhalfand10" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LA1and20' AS "column", 20 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LA1and20" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LATracts_half' AS "column", 21 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LATracts_half" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LATracts1' AS "column", 22 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LATracts1" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LATracts10' AS "column", 23 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LATracts10" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LATracts20' AS "column", 24 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LATracts20" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LATractsVehicle_20' AS "column", 25 AS position, 'int' AS type, count(*) FILTER (WHERE NOT ("LATractsVehicle_20" IS NULL)) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LAPOP1_10' AS "column", 26 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("LAPOP1_10" IS NULL OR isnan("LAPOP1_10"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LAPOP1_20' AS "column", 27 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("LAPOP1_20" IS NULL OR isnan("LAPOP1_20"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LALOWI1_10' AS "column", 28 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("LALOWI1_10" IS NULL OR isnan("LALOWI1_10"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'LALOWI1_20' AS "column", 29 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("LALOWI1_20" IS NULL OR isnan("LALOWI1_20"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lawhitehalfshare' AS "column", 30 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lawhitehalfshare" IS NULL OR isnan("lawhitehalfshare"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lablackhalfshare' AS "column", 31 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lablackhalfshare" IS NULL OR isnan("lablackhalfshare"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lahisphalfshare' AS "column", 32 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lahisphalfshare" IS NULL OR isnan("lahisphalfshare"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laasianhalfshare' AS "column", 33 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laasianhalfshare" IS NULL OR isnan("laasianhalfshare"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laaianhalfshare' AS "column", 34 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laaianhalfshare" IS NULL OR isnan("laaianhalfshare"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laomultirhalfshare' AS "column", 35 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laomultirhalfshare" IS NULL OR isnan("laomultirhalfshare"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lanhopihalfshare' AS "column", 36 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lanhopihalfshare" IS NULL OR isnan("lanhopihalfshare"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lahunvhalfshare' AS "column", 37 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lahunvhalfshare" IS NULL OR isnan("lahunvhalfshare"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lasnaphalfshare' AS "column", 38 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lasnaphalfshare" IS NULL OR isnan("lasnaphalfshare"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lapop1' AS "column", 39 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lapop1" IS NULL OR isnan("lapop1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lapop1share' AS "column", 40 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lapop1share" IS NULL OR isnan("lapop1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lalowi1' AS "column", 41 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lalowi1" IS NULL OR isnan("lalowi1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lalowi1share' AS "column", 42 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lalowi1share" IS NULL OR isnan("lalowi1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lakids1' AS "column", 43 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lakids1" IS NULL OR isnan("lakids1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lakids1share' AS "column", 44 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lakids1share" IS NULL OR isnan("lakids1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laseniors1' AS "column", 45 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laseniors1" IS NULL OR isnan("laseniors1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laseniors1share' AS "column", 46 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laseniors1share" IS NULL OR isnan("laseniors1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lahunv1' AS "column", 47 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lahunv1" IS NULL OR isnan("lahunv1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lahunv1share' AS "column", 48 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lahunv1share" IS NULL OR isnan("lahunv1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lasnap1' AS "column", 49 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lasnap1" IS NULL OR isnan("lasnap1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lasnap1share' AS "column", 50 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lasnap1share" IS NULL OR isnan("lasnap1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lawhite1' AS "column", 51 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lawhite1" IS NULL OR isnan("lawhite1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lawhite1share' AS "column", 52 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lawhite1share" IS NULL OR isnan("lawhite1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lablack1' AS "column", 53 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lablack1" IS NULL OR isnan("lablack1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lablack1share' AS "column", 54 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lablack1share" IS NULL OR isnan("lablack1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laasian1' AS "column", 55 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laasian1" IS NULL OR isnan("laasian1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laasian1share' AS "column", 56 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laasian1share" IS NULL OR isnan("laasian1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lanhopi1' AS "column", 57 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lanhopi1" IS NULL OR isnan("lanhopi1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lanhopi1share' AS "column", 58 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lanhopi1share" IS NULL OR isnan("lanhopi1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laaian1' AS "column", 59 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laaian1" IS NULL OR isnan("laaian1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laaian1share' AS "column", 60 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laaian1share" IS NULL OR isnan("laaian1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laomultir1' AS "column", 61 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laomultir1" IS NULL OR isnan("laomultir1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'laomultir1share' AS "column", 62 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("laomultir1share" IS NULL OR isnan("laomultir1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lahisp1' AS "column", 63 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lahisp1" IS NULL OR isnan("lahisp1"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'lahisp1share' AS "column", 64 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("lahisp1share" IS NULL OR isnan("lahisp1share"))) AS non_null, count(*) AS rows FROM tract_atlas
UNION ALL
SELECT 'TractLOWI' AS "column", 65 AS position, 'double' AS type, count(*) FILTER (WHERE NOT ("TractLOWI" IS NULL OR isnan("TractLOWI"))) AS non_null, count(*) AS rows FROM tract_atlas
)
