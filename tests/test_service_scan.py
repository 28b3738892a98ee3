"""A scan that stops and goes on, over replies saved in folders."""

import json

import pytest

from blockreach.streaming import tables
from blockreach.streaming.service_scan import save_replies, saved_replies, scan_service


@pytest.fixture
def service(tmp_path):
    """Made-up layers: one whose server caps replies at 30 features, and an empty one."""
    folders = {}
    for name, total in (("stops", 100), ("none", 0)):
        folder = tmp_path / name
        folder.mkdir()
        (folder / "count.json").write_text(json.dumps({"count": total}))
        for at in sorted({*range(0, total, 40), *range(30, total, 40)}):
            page = [{"attributes": {"OBJECTID": i}, "geometry": {"x": -74.0, "y": 4.6}} for i in range(at, min(total, at - at % 40 + 40, at + 30))]
            (folder / f"offset-{at}.json").write_text(json.dumps({"features": page}))
        folders[name] = str(folder)
    return folders


def test_a_stopped_scan_goes_on(spark, service, tmp_path):
    root = str(tmp_path / "scan")
    scan = lambda batches=None: scan_service(spark, service, root, page=40, batch=2, batches=batches, transport="replay")
    assert scan(1) is None
    first = {r.reply_id: r.received_at for r in saved_replies(spark, root).collect()}
    (tmp_path / "stops" / "offset-0.json").unlink()  # a page that is saved is not asked for again
    landed = scan()
    assert sorted(r.objectid for r in landed.collect()) == list(range(100))
    later = {r.reply_id: r.received_at for r in saved_replies(spark, root).collect()}
    assert first.items() < later.items()
    assert scan().count() == 100


def test_an_error_is_asked_again_and_kept(spark, service, tmp_path):
    (tmp_path / "stops" / "offset-40.json").write_text('{"error": {"code": 504}}')
    landed = scan_service(spark, service, str(tmp_path / "scan"), page=40, transport="replay")
    # The run of this layer failed, so it lands nothing; its replies are all there.
    assert landed.count() == 0
    assert saved_replies(spark, str(tmp_path / "scan")).where("body like '%504%'").count() == 3


def test_a_batch_cut_short_counts_once(spark, tmp_path):
    requests = spark.range(10).withColumnRenamed("id", "number")
    root = str(tmp_path / "scan")
    save_replies(requests, lambda r: r, root, batch=4, batches=2)
    tables.commit(spark, root + "/replies", 1, requests.where("number between 4 and 7"))  # as if asked anew
    assert save_replies(requests, lambda r: r, root, batch=4)
    assert sorted(r.number for r in saved_replies(spark, root).collect()) == list(range(10))


def test_no_requests(spark, tmp_path):
    assert save_replies(spark.range(0).withColumnRenamed("id", "number"), lambda r: r, str(tmp_path))
