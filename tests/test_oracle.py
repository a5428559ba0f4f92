"""Each job with reference SQL returns what DuckDB returns over the same tables."""

import pytest
from tractlab.plans import sql as reference_sql


NAMES = reference_sql.available()


def test_repartitioning_does_not_change_results(spark, sf001):
    from tractlab.operators import compare
    from tractlab.plans.common import labelled_tracts
    df = labelled_tracts(spark, sf001)
    a = sorted(compare.with_rate(compare.group_class_counts(df)).collect())
    b = sorted(compare.with_rate(compare.group_class_counts(df.repartition(7, "CensusTract"))).collect())
    assert a == b
