-- Mean half-mile low-access share of seven groups per desert class, in long form.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
l AS (SELECT CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS is_desert, * FROM t)
SELECT 'White' AS Race, 'food_desert_yes' AS Desert_Status, avg(CASE WHEN isnan(lawhitehalfshare) THEN NULL ELSE lawhitehalfshare END) FILTER (WHERE is_desert = 1) AS Share FROM l
UNION ALL
SELECT 'White' AS Race, 'food_desert_no' AS Desert_Status, avg(CASE WHEN isnan(lawhitehalfshare) THEN NULL ELSE lawhitehalfshare END) FILTER (WHERE is_desert = 0) AS Share FROM l
UNION ALL
SELECT 'Black' AS Race, 'food_desert_yes' AS Desert_Status, avg(CASE WHEN isnan(lablackhalfshare) THEN NULL ELSE lablackhalfshare END) FILTER (WHERE is_desert = 1) AS Share FROM l
UNION ALL
SELECT 'Black' AS Race, 'food_desert_no' AS Desert_Status, avg(CASE WHEN isnan(lablackhalfshare) THEN NULL ELSE lablackhalfshare END) FILTER (WHERE is_desert = 0) AS Share FROM l
UNION ALL
SELECT 'Latino' AS Race, 'food_desert_yes' AS Desert_Status, avg(CASE WHEN isnan(lahisphalfshare) THEN NULL ELSE lahisphalfshare END) FILTER (WHERE is_desert = 1) AS Share FROM l
UNION ALL
SELECT 'Latino' AS Race, 'food_desert_no' AS Desert_Status, avg(CASE WHEN isnan(lahisphalfshare) THEN NULL ELSE lahisphalfshare END) FILTER (WHERE is_desert = 0) AS Share FROM l
UNION ALL
SELECT 'Asian' AS Race, 'food_desert_yes' AS Desert_Status, avg(CASE WHEN isnan(laasianhalfshare) THEN NULL ELSE laasianhalfshare END) FILTER (WHERE is_desert = 1) AS Share FROM l
UNION ALL
SELECT 'Asian' AS Race, 'food_desert_no' AS Desert_Status, avg(CASE WHEN isnan(laasianhalfshare) THEN NULL ELSE laasianhalfshare END) FILTER (WHERE is_desert = 0) AS Share FROM l
UNION ALL
SELECT 'Native' AS Race, 'food_desert_yes' AS Desert_Status, avg(CASE WHEN isnan(laaianhalfshare) THEN NULL ELSE laaianhalfshare END) FILTER (WHERE is_desert = 1) AS Share FROM l
UNION ALL
SELECT 'Native' AS Race, 'food_desert_no' AS Desert_Status, avg(CASE WHEN isnan(laaianhalfshare) THEN NULL ELSE laaianhalfshare END) FILTER (WHERE is_desert = 0) AS Share FROM l
UNION ALL
SELECT 'Multi' AS Race, 'food_desert_yes' AS Desert_Status, avg(CASE WHEN isnan(laomultirhalfshare) THEN NULL ELSE laomultirhalfshare END) FILTER (WHERE is_desert = 1) AS Share FROM l
UNION ALL
SELECT 'Multi' AS Race, 'food_desert_no' AS Desert_Status, avg(CASE WHEN isnan(laomultirhalfshare) THEN NULL ELSE laomultirhalfshare END) FILTER (WHERE is_desert = 0) AS Share FROM l
UNION ALL
SELECT 'Pacific' AS Race, 'food_desert_yes' AS Desert_Status, avg(CASE WHEN isnan(lanhopihalfshare) THEN NULL ELSE lanhopihalfshare END) FILTER (WHERE is_desert = 1) AS Share FROM l
UNION ALL
SELECT 'Pacific' AS Race, 'food_desert_no' AS Desert_Status, avg(CASE WHEN isnan(lanhopihalfshare) THEN NULL ELSE lanhopihalfshare END) FILTER (WHERE is_desert = 0) AS Share FROM l
