-- Tracts whose county name isn't the one that most tracts of their county code carry.
WITH t AS (SELECT DISTINCT CensusTract, County, CensusTract // 1000000 AS code FROM tract_atlas),
n AS (SELECT code, regexp_replace(County, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS name FROM t),
c AS (SELECT code, name, count(*) AS tracts FROM n WHERE name <> '' GROUP BY code, name),
b AS (SELECT code, name FROM c QUALIFY row_number() OVER (PARTITION BY code ORDER BY tracts DESC, name COLLATE "binary") = 1)
SELECT t.CensusTract, t.County AS stored, b.name AS repaired FROM t JOIN b USING (code) WHERE t.County IS DISTINCT FROM b.name
