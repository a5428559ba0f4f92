-- Tracts ranked by poverty rate, highest first, missing rates last.
WITH t AS (SELECT DISTINCT CensusTract, CASE WHEN isnan(PovertyRate) THEN NULL ELSE PovertyRate END AS PovertyRate FROM tract_atlas)
SELECT CensusTract, PovertyRate,
       CAST(row_number() OVER (ORDER BY PovertyRate DESC NULLS LAST, CensusTract ASC) AS BIGINT) AS position
FROM t
