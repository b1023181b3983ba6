"""Silver does not depend on shuffle partitions, ANSI mode or the session zone."""

import os

from txnlake.plans.silver_queries import silver


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_silver_is_invariant(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    baseline = _rows(silver(spark, tables))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.ansi.enabled", "true")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        changed = _rows(silver(spark, tables))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(changed) == len(baseline)
    for a, b in zip(changed, baseline):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float) and x != y:
                assert abs(x - y) <= 1e-9 * max(1.0, abs(y))
            else:
                assert x == y
