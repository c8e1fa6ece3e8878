"""The nightly refresh stores what the single jobs store, and survives a load that fails."""

from __future__ import annotations

import os

import pytest

from sellerlake.plans import funnel, pnl, refresh, settlements
from sellerlake.sources.tables import Tables


def test_refresh_equals_the_single_jobs_and_can_be_repeated(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    first = refresh.refresh_warehouse(spark, Tables(spark, path), scratch, pnl.AS_OF).collect()
    rows = {r.name: r.rows for r in first}
    assert len(first) == 12 and {r.status for r in first} == {"ok"}
    for name, run in (("report_funnel_month", funnel.run_report_funnel_month), ("report_payout", settlements.run_report_payout),
                      ("load_pnl_flat_rate", pnl.run_load_pnl_flat_rate), ("report_funnel_ytd", funnel.run_report_funnel_ytd)):
        assert rows[name] == run(spark, path).count(), name
    assert refresh.refresh_warehouse(spark, Tables(spark, path), scratch, pnl.AS_OF).collect() == first


def test_a_failed_load_does_not_stop_the_others(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd data")
    done = {r.name: r for r in refresh.refresh_warehouse(spark, Tables(spark, odd), scratch, pnl.AS_OF).collect()}
    assert [name for name, r in done.items() if r.status == "failed"] == ["load_tariffs"]
    assert done["load_tariffs"].rows == 0 and done["report_pnl"].rows > 0
