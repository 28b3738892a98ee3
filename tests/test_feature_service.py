import json
import os

import pytest
from pyspark.errors import PythonException

from blockreach.sources.feature_service import read_feature_service


def _feature(oid):
    # Made-up stop features for a replayed service.
    return {"attributes": {"OBJECTID": oid, "NOMBRE": f"Parada {oid} ñ"},
            "geometry": {"x": -74.1 + oid * 1e-5, "y": 4.6}}


def _save(folder, total, cap, batch=2000, error_at=None):
    """Saved replies for every offset a reader asks for: page starts and cap steps."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "count.json"), "w") as fh:
        json.dump({"count": total}, fh)
    for offset in sorted(set(range(0, total, cap)) | set(range(0, total, batch))):
        if error_at is not None and offset == error_at:
            reply = {"error": {"code": 500, "message": "made-up failure"}}
        else:
            reply = {"features": [_feature(i + 1) for i in range(offset, min(total, offset + cap))]}
        with open(os.path.join(folder, f"offset-{offset}.json"), "w") as fh:
            json.dump(reply, fh)
    return folder


@pytest.mark.parametrize("cap", [2000, 1000])
def test_pages_land_every_feature_once(spark, tmp_path, cap):
    folder = _save(str(tmp_path / "svc"), total=4001, cap=cap)
    df = read_feature_service(spark, transport="replay", replay_dir=folder, batch=2000)
    assert df.rdd.getNumPartitions() == 3
    rows = df.collect()
    assert len(rows) == 4001
    assert sorted(r.objectid for r in rows) == list(range(1, 4002))
    assert {r.page_offset for r in rows} == {0, 2000, 4000}
    assert json.loads(rows[0].attributes)["NOMBRE"].endswith("ñ")


def test_error_body_fails_the_read(spark, tmp_path):
    folder = _save(str(tmp_path / "svc"), total=4001, cap=1000, error_at=3000)
    with pytest.raises(PythonException, match="feature service error"):
        read_feature_service(spark, transport="replay", replay_dir=folder, batch=2000).collect()


def test_missing_options_are_refused(spark):
    with pytest.raises(Exception):
        read_feature_service(spark).collect()
