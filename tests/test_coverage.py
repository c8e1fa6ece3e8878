"""Missing weeks and days on a small made-up feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sellerlake.plans.coverage import missing_loads


def test_gaps_are_merged_and_error_pages_do_not_count(spark):
    line = ("account string, fetched_at timestamp_ntz, page_no int, line_pos int, errors string, realizationreport_id long, "
            "rrd_id long, srid string, date_from string")
    at = dt.datetime(2025, 7, 1)
    lines = spark.createDataFrame([("кедр", at, 1, 0, None, 1, 1, "s", "2025-06-09"), ("Лес", at, 1, 0, "limit", None, None, None, None)], line)
    items = (spark.createDataFrame([("КЕДР", "2025-06-03"), ("Кедр", "2025-06-05")], "account string, d string")
             .select("account", F.lit("daily").alias("report"), F.expr("struct(struct(struct(d as end) as period) as selected)").alias("statistic")))
    got = {tuple(r) for r in missing_loads(lines, items, dt.date(2025, 6, 2), dt.date(2025, 6, 22)).collect()}
    day = lambda n: dt.date(2025, 6, n)
    assert got == {("settlements", "КЕДР", day(2), day(8), 1), ("settlements", "КЕДР", day(16), day(22), 1),
                   ("settlements", "ЛЕС", day(2), day(22), 3), ("funnel", "КЕДР", day(2), day(2), 1),
                   ("funnel", "КЕДР", day(4), day(4), 1), ("funnel", "КЕДР", day(6), day(22), 17), ("funnel", "ЛЕС", day(2), day(22), 21)}
