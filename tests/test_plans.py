"""Physical plans: the export stays in the JVM and its windows reach the scans."""

import contextlib
import io

from visitlake.params import MONITORING_RUN
from visitlake.plans.export import visit_export
from visitlake.sources.tables import Sources


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_export_plan_has_no_python_expand_or_cartesian(spark, sf001):
    text = plan_text(visit_export(Sources(spark, sf001), MONITORING_RUN))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "Expand", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad
    assert "BroadcastHashJoin" in text


def test_window_filters_are_pushed_to_the_scans(spark, sf001):
    text = plan_text(visit_export(Sources(spark, sf001), MONITORING_RUN))
    assert "GreaterThanOrEqual(vstdate,2025-07-01)" in text
    assert "GreaterThanOrEqual(begin_date_time,2025-07-01T00:00)" in text


def test_charge_rollups_share_one_charges_scan(spark, sf001):
    text = plan_text(visit_export(Sources(spark, sf001), MONITORING_RUN))
    scans = [line for line in text.splitlines() if "Location:" in line and "charges.parquet" in line]
    assert len(scans) == 1
