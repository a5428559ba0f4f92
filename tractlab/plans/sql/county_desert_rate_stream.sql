-- County desert counts and rates over the whole streamed input.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
l AS (SELECT County, CASE WHEN (coalesce(LILATracts_halfAnd10 = 1, false) OR coalesce(LILATracts_1And20 = 1, false)) AND coalesce(HUNVFlag = 1, false) THEN 1 ELSE 0 END AS is_desert FROM t WHERE County IS NOT NULL),
c AS (SELECT County, CAST(count(*) FILTER (WHERE is_desert = 1) AS BIGINT) AS desert_yes,
             CAST(count(*) FILTER (WHERE is_desert = 0) AS BIGINT) AS desert_no
      FROM l GROUP BY County)
SELECT County, desert_yes, desert_no,
       round_even(CAST(desert_yes AS DOUBLE) / (desert_yes + desert_no) * 100 * 100, 0) / 100 AS rate
FROM c
