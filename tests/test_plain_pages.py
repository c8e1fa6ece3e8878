"""Pages landed exactly as the API sends them: plain arrays without an envelope.  All values are made up."""

from __future__ import annotations

import json
import os

from sellerlake.schemas import _schema
from sellerlake.sources import pages


def land(root: str, folder: str, *documents) -> None:
    os.makedirs(f"{root}/{folder}")
    with open(f"{root}/{folder}/pages.json", "w") as file:
        file.writelines((d if isinstance(d, str) else json.dumps(d)) + "\n" for d in documents)


def test_settlement_lines_with_and_without_envelope(spark, scratch):
    land(scratch, "account=A", [{"rrd_id": 1, "srid": "a"}, {"rrd_id": 2}], [], "", "[{\"rrd_id\": ",
         {"fetched_at": "2025-12-01T10:00:00", "page": 3, "lines": [{"rrd_id": 4}]},
         {"fetched_at": "2025-12-01T11:00:00", "page": 4, "errors": "too many requests"})
    rows = pages.scan_settlement_pages(spark, scratch, _schema("rrd_id bigint, srid string")).collect()
    assert sorted((r.account, r.page_no, r.line_pos, r.rrd_id or 0, r.srid or "", r.errors or "") for r in rows
                  if r.rrd_id or r.errors) == [
        ("A", 1, 0, 1, "a", ""), ("A", 1, 1, 2, "", ""), ("A", 3, 0, 4, "", ""), ("A", 4, 0, 0, "", "too many requests")]
    assert all(r.fetched_at is not None for r in rows)


def test_campaign_listing_as_a_plain_array(spark, scratch):
    land(scratch, "unified/account=A/status=9/type=8", [{"advertId": 7, "nmId": 70, "name": "x"}])
    land(scratch, "manual/account=A", {"adverts": [{"id": 8, "status": 11, "type": 9, "nmId": 80, "name": "y"}]})
    rows = pages.scan_campaigns(spark, f"{scratch}/unified", f"{scratch}/manual").collect()
    assert sorted((r.advert_id, r.listing, r.status, r.type, r.nm_id) for r in rows) == [
        (7, "unified", 9, 8, 70), (8, "manual", 11, 9, 80)]
