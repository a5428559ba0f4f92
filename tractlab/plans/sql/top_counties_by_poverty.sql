-- The ten counties with the highest mean poverty rate.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
m AS (SELECT County, avg(CASE WHEN isnan(PovertyRate) THEN NULL ELSE PovertyRate END) AS mean_poverty
      FROM t WHERE County IS NOT NULL GROUP BY County),
k AS (SELECT CAST(row_number() OVER (ORDER BY mean_poverty DESC, County ASC) AS INTEGER) AS rank, *
      FROM m WHERE mean_poverty IS NOT NULL)
SELECT rank, County, mean_poverty FROM k WHERE rank <= 10
