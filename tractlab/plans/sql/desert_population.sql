-- People, homes and land, in all and in food deserts, per nation, state and county.
WITH t AS (SELECT DISTINCT CensusTract, State, County, Pop2010, OHU2010,
  coalesce(LILATracts_halfAnd10 = 1 OR LILATracts_1And20 = 1, false) AND coalesce(HUNVFlag = 1, false) AS desert
  FROM tract_atlas),
r AS (SELECT t.*, b.ALAND FROM t LEFT JOIN tract_boundaries b ON b.GEOID = lpad(CAST(t.CensusTract AS VARCHAR), 11, '0')),
a AS (SELECT 'nation' AS level, '' AS State, '' AS County, Pop2010, OHU2010, ALAND, desert FROM r
  UNION ALL SELECT 'state', State, '', Pop2010, OHU2010, ALAND, desert FROM r
  UNION ALL SELECT 'county', State, County, Pop2010, OHU2010, ALAND, desert FROM r WHERE County IS NOT NULL),
s AS (SELECT level, State, County, sum(Pop2010) AS people, coalesce(sum(Pop2010) FILTER (WHERE desert), 0) AS desert_people,
  sum(OHU2010) AS homes, coalesce(sum(OHU2010) FILTER (WHERE desert), 0) AS desert_homes,
  coalesce(sum(ALAND), 0) / 1e6 AS land_km2, coalesce(sum(ALAND) FILTER (WHERE desert), 0) / 1e6 AS desert_land_km2
  FROM a GROUP BY ALL)
SELECT level, State, County, CAST(people AS BIGINT) AS people, CAST(desert_people AS BIGINT) AS desert_people,
  CASE WHEN people > 0 THEN 100.0 * desert_people / people END AS desert_pct,
  CAST(homes AS BIGINT) AS homes, CAST(desert_homes AS BIGINT) AS desert_homes,
  CAST(land_km2 AS DOUBLE) AS land_km2, CAST(desert_land_km2 AS DOUBLE) AS desert_land_km2
FROM s
