-- Levels of State and County and the rows at each level.
WITH u AS (
SELECT 'State' AS "column", State AS level FROM tract_atlas WHERE State IS NOT NULL
UNION ALL
SELECT 'County', County FROM tract_atlas WHERE County IS NOT NULL),
g AS (SELECT "column", level, count(*) AS rows FROM u GROUP BY "column", level)
SELECT "column", level, CAST(rows AS BIGINT) AS rows, CAST(count(*) OVER (PARTITION BY "column") AS BIGINT) AS levels FROM g
