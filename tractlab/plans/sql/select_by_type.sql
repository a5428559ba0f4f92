-- The key and every floating-point measure of each distinct tract.
WITH t AS (SELECT DISTINCT * FROM tract_atlas)
SELECT CensusTract, CASE WHEN isnan("NUMGQTRS") THEN NULL ELSE "NUMGQTRS" END AS "NUMGQTRS", CASE WHEN isnan("PCTGQTRS") THEN NULL ELSE "PCTGQTRS" END AS "PCTGQTRS", CASE WHEN isnan("PovertyRate") THEN NULL ELSE "PovertyRate" END AS "PovertyRate", CASE WHEN isnan("MedianFamilyIncome") THEN NULL ELSE "MedianFamilyIncome" END AS "MedianFamilyIncome", CASE WHEN isnan("LAPOP1_10") THEN NULL ELSE "LAPOP1_10" END AS "LAPOP1_10", CASE WHEN isnan("LAPOP1_20") THEN NULL ELSE "LAPOP1_20" END AS "LAPOP1_20", CASE WHEN isnan("LALOWI1_10") THEN NULL ELSE "LALOWI1_10" END AS "LALOWI1_10", CASE WHEN isnan("LALOWI1_20") THEN NULL ELSE "LALOWI1_20" END AS "LALOWI1_20", CASE WHEN isnan("lawhitehalfshare") THEN NULL ELSE "lawhitehalfshare" END AS "lawhitehalfshare", CASE WHEN isnan("lablackhalfshare") THEN NULL ELSE "lablackhalfshare" END AS "lablackhalfshare", CASE WHEN isnan("lahisphalfshare") THEN NULL ELSE "lahisphalfshare" END AS "lahisphalfshare", CASE WHEN isnan("laasianhalfshare") THEN NULL ELSE "laasianhalfshare" END AS "laasianhalfshare", CASE WHEN isnan("laaianhalfshare") THEN NULL ELSE "laaianhalfshare" END AS "laaianhalfshare", CASE WHEN isnan("laomultirhalfshare") THEN NULL ELSE "laomultirhalfshare" END AS "laomultirhalfshare", CASE WHEN isnan("lanhopihalfshare") THEN NULL ELSE "lanhopihalfshare" END AS "lanhopihalfshare", CASE WHEN isnan("lahunvhalfshare") THEN NULL ELSE "lahunvhalfshare" END AS "lahunvhalfshare", CASE WHEN isnan("lasnaphalfshare") THEN NULL ELSE "lasnaphalfshare" END AS "lasnaphalfshare", CASE WHEN isnan("lapop1") THEN NULL ELSE "lapop1" END AS "lapop1", CASE WHEN isnan("lapop1share") THEN NULL ELSE "lapop1share" END AS "lapop1share", CASE WHEN isnan("lalowi1") THEN NULL ELSE "lalowi1" END AS "lalowi1", CASE WHEN isnan("lalowi1share") THEN NULL ELSE "lalowi1share" END AS "lalowi1share", CASE WHEN isnan("lakids1") THEN NULL ELSE "lakids1" END AS "lakids1", CASE WHEN isnan("lakids1share") THEN NULL ELSE "lakids1share" END AS "lakids1share", CASE WHEN isnan("laseniors1") THEN NULL ELSE "laseniors1" END AS "laseniors1", CASE WHEN isnan("laseniors1share") THEN NULL ELSE "laseniors1share" END AS "laseniors1share", CASE WHEN isnan("lahunv1") THEN NULL ELSE "lahunv1" END AS "lahunv1", CASE WHEN isnan("lahunv1share") THEN NULL ELSE "lahunv1share" END AS "lahunv1share", CASE WHEN isnan("lasnap1") THEN NULL ELSE "lasnap1" END AS "lasnap1", CASE WHEN isnan("lasnap1share") THEN NULL ELSE "lasnap1share" END AS "lasnap1share", CASE WHEN isnan("lawhite1") THEN NULL ELSE "lawhite1" END AS "lawhite1", CASE WHEN isnan("lawhite1share") THEN NULL ELSE "lawhite1share" END AS "lawhite1share", CASE WHEN isnan("lablack1") THEN NULL ELSE "lablack1" END AS "lablack1", CASE WHEN isnan("lablack1share") THEN NULL ELSE "lablack1share" END AS "lablack1share", CASE WHEN isnan("laasian1") THEN NULL ELSE "laasian1" END AS "laasian1", CASE WHEN isnan("laasian1share") THEN NULL ELSE "laasian1share" END AS "laasian1share", CASE WHEN isnan("lanhopi1") THEN NULL ELSE "lanhopi1" END AS "lanhopi1", CASE WHEN isnan("lanhopi1share") THEN NULL ELSE "lanhopi1share" END AS "lanhopi1share", CASE WHEN isnan("laaian1") THEN NULL ELSE "laaian1" END AS "laaian1", CASE WHEN isnan("laaian1share") THEN NULL ELSE "laaian1share" END AS "laaian1share", CASE WHEN isnan("laomultir1") THEN NULL ELSE "laomultir1" END AS "laomultir1", CASE WHEN isnan("laomultir1share") THEN NULL ELSE "laomultir1share" END AS "laomultir1share", CASE WHEN isnan("lahisp1") THEN NULL ELSE "lahisp1" END AS "lahisp1", CASE WHEN isnan("lahisp1share") THEN NULL ELSE "lahisp1share" END AS "lahisp1share", CASE WHEN isnan("TractLOWI") THEN NULL ELSE "TractLOWI" END AS "TractLOWI" FROM t
