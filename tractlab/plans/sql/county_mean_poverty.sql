-- Unweighted mean poverty rate per county.
WITH t AS (SELECT DISTINCT * FROM tract_atlas)
SELECT County, avg(CASE WHEN isnan(PovertyRate) THEN NULL ELSE PovertyRate END) AS mean_poverty
FROM t WHERE County IS NOT NULL GROUP BY County
