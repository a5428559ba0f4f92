-- Median family income per county, rounded half to even.
WITH t AS (SELECT DISTINCT * FROM tract_atlas)
SELECT County, round_even(median(CASE WHEN isnan(MedianFamilyIncome) THEN NULL ELSE MedianFamilyIncome END), 0) AS median_income
FROM t WHERE County IS NOT NULL GROUP BY County
