-- Boundary rows per coordinate reference system.
SELECT crs, CAST(count(*) AS BIGINT) AS boundaries FROM tract_boundaries GROUP BY crs
