-- The first and last five distinct tracts in tract-code order.
WITH t AS (SELECT DISTINCT CensusTract, State, County FROM tract_atlas),
h AS (SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY CensusTract ASC) AS INTEGER) AS position, * FROM t),
e AS (SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY CensusTract DESC) AS INTEGER) AS position, * FROM t)
SELECT "end", position, CensusTract, State, County FROM h WHERE position <= 5
UNION ALL
SELECT "end", position, CensusTract, State, County FROM e WHERE position <= 5
