-- The ten counties with the highest rounded median family income.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
m AS (SELECT County, round_even(median(CASE WHEN isnan(MedianFamilyIncome) THEN NULL ELSE MedianFamilyIncome END), 0) AS median_income
      FROM t WHERE County IS NOT NULL GROUP BY County),
k AS (SELECT CAST(row_number() OVER (ORDER BY median_income DESC, County ASC) AS INTEGER) AS rank, *
      FROM m WHERE median_income IS NOT NULL)
SELECT rank, County, median_income FROM k WHERE rank <= 10
