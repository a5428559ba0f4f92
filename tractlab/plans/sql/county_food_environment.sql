-- Per county FIPS: desert counts and rate beside the workbook's store and access measures.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
l AS (SELECT CAST(CensusTract // 1000000 AS BIGINT) AS FIPS, Pop2010, CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS is_desert FROM t),
c AS (SELECT FIPS, CAST(count(*) AS BIGINT) AS tracts, CAST(sum(Pop2010) AS BIGINT) AS population,
             CAST(count(*) FILTER (WHERE is_desert = 1) AS BIGINT) AS desert_yes,
             CAST(count(*) FILTER (WHERE is_desert = 0) AS BIGINT) AS desert_no
      FROM l GROUP BY FIPS)
SELECT c.FIPS, c.tracts, c.population, c.desert_yes, c.desert_no,
       round_even(CAST(c.desert_yes AS DOUBLE) / (c.desert_yes + c.desert_no) * 100 * 100, 0) / 100 AS rate,
       s.GROC16, s.SUPERC16, s.CONVS16, a.PCT_LACCESS_POP15, a.LACCESS_HHNV15,
       s.GROC16 * 1000.0 / nullif(CAST(c.population AS DOUBLE), 0) AS grocery_per_1000
FROM c LEFT JOIN env_stores s ON CAST(s.FIPS AS BIGINT) = c.FIPS LEFT JOIN env_access a ON CAST(a.FIPS AS BIGINT) = c.FIPS
