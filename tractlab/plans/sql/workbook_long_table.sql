-- Every value of the county sheets with its documented name and unit.
WITH s AS (SELECT * FROM env_stores UNPIVOT INCLUDE NULLS (value FOR code IN (COLUMNS(* EXCLUDE (FIPS, State, County))))),
a AS (SELECT * FROM env_access UNPIVOT INCLUDE NULLS (value FOR code IN (COLUMNS(* EXCLUDE (FIPS, State, County))))),
m AS (SELECT FIPS, State, County, 'STORES' AS sheet, code, value FROM s
  UNION ALL SELECT FIPS, State, County, 'ACCESS', code, value FROM a),
v AS (SELECT DISTINCT Variable_Code, Variable_Name, Units FROM env_variable_list)
SELECT FIPS, State, County, sheet, code, Variable_Name AS name, Units AS units,
  CASE WHEN NOT isnan(value) THEN value END AS value
FROM m LEFT JOIN v ON Variable_Code = code
