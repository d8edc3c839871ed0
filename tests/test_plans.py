"""Physical plan properties: JVM-only typed paths, pruned scans, partial aggregation."""

import contextlib
import io

from eventflow.plans import changes, state_orders


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(state_orders.state_key_quality(spark, sf001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("value" not in line and "timestamp" not in line for line in read)
