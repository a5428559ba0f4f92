-- Tract values that break a rule of their column.
WITH t AS (SELECT DISTINCT * FROM tract_atlas),
p AS (UNPIVOT (SELECT CensusTract, PCTGQTRS, PovertyRate, COLUMNS('share$') FROM t)
  ON COLUMNS(* EXCLUDE (CensusTract)) INTO NAME "column" VALUE value),
f AS (UNPIVOT (SELECT CensusTract, Urban, GroupQuartersFlag, HUNVFlag, LowIncomeTracts, COLUMNS('^(LILATracts_|LA[1ht]|LATracts)') FROM t)
  ON COLUMNS(* EXCLUDE (CensusTract)) INTO NAME "column" VALUE value),
l AS (UNPIVOT (SELECT CensusTract, COLUMNS('^LILATracts_') FROM t WHERE LowIncomeTracts = 0)
  ON COLUMNS(* EXCLUDE (CensusTract)) INTO NAME "column" VALUE value)
SELECT CensusTract, 'percent' AS rule, "column", value FROM p WHERE NOT isnan(value) AND (value < 0 OR value > 100)
UNION ALL SELECT CensusTract, 'flag', "column", CAST(value AS DOUBLE) FROM f WHERE value NOT IN (0, 1)
UNION ALL SELECT CensusTract, 'low_income', "column", CAST(value AS DOUBLE) FROM l WHERE value = 1
UNION ALL SELECT CensusTract, 'group_quarters', 'GroupQuartersFlag', CAST(GroupQuartersFlag AS DOUBLE) FROM t
  WHERE NOT isnan(PCTGQTRS) AND ((GroupQuartersFlag = 1 AND PCTGQTRS < 67) OR (GroupQuartersFlag = 0 AND PCTGQTRS >= 67))
