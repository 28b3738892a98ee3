"""Positions, pages and ready page replies against a plain sort."""

import json
import random
import re

import pytest

from blockreach.operators import paging
from blockreach.plans import indicator_jobs
from blockreach.sources import indicator_csv


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    some = [(rng.choice(["", "a", "é", "\U0001f600", "￮", None, "b "]), rng.choice([None, "1", "07"]), str(rng.randrange(40))) for _ in range(700)]
    return some + [("a", "1", "9")] * 400  # one row holds a third of the table


@pytest.fixture(scope="module")
def in_order(rows):
    # Nulls last; UTF-8 bytes sort like code points.
    return sorted(rows, key=lambda r: [(v is None, (v or "").encode()) for v in r])


@pytest.fixture(scope="module")
def stored(spark, rows, tmp_path_factory):
    df = spark.createDataFrame(rows, "code string, n string, m string").repartition(5)
    return paging.write_sorted(df, str(tmp_path_factory.mktemp("sorted") / "table"), range_rows=50)


@pytest.mark.parametrize("offset,limit", [(0, 1), (0, 30), (333, 200), (1090, 50), (5000, 10)])
def test_any_page_is_found(spark, stored, in_order, offset, limit):
    page = paging.read_page(spark, stored, offset, limit)
    found = sorted(map(tuple, page.collect()), key=lambda r: r[0])
    assert found == [(i + 1, *r) for i, r in enumerate(in_order)][offset : offset + limit]


def test_a_deep_page_reads_few_ranges(spark, stored):
    page = paging.read_page(spark, stored, 1000, 20)
    assert spark.read.parquet(stored + "/ranges").count() > 5
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*range#\d+ = \d+", plan)


def test_pages_hold_every_row_once(spark, stored, in_order):
    pages = sorted(paging.all_pages(spark, stored, 64).collect())
    assert [p.offset for p in pages] == list(range(0, len(in_order), 64))
    assert [tuple(r) for p in pages for r in p.data] == in_order
    assert [p.rows for p in pages] == [len(p.data) for p in pages]
    assert paging.total_rows(spark, stored) == len(in_order)


def test_replies_of_an_indicator_table(spark, tmp_path):
    table = spark.createDataFrame([(f"{i:04}", None if i % 3 else 'a "b"\n', "1") for i in range(450)], "mancodigo string, barrio string, sitp_count string")
    table.write.parquet(str(tmp_path / "indicator_snapshot.parquet"))
    pages = {r.offset: (r.rows, json.loads(r.document)) for r in indicator_jobs.publish_block_pages(spark, str(tmp_path)).collect()}
    assert {o: n for o, (n, _) in pages.items()} == {0: 200, 200: 200, 400: 50}
    assert all((d["total"], d["limit"], d["offset"]) == (450, 200, o) for o, (_, d) in pages.items())
    want = [r.asDict() for r in indicator_csv.indicator_text(table).orderBy("mancodigo").collect()]
    assert pages[0][1]["data"] + pages[200][1]["data"] + pages[400][1]["data"] == want


def test_an_empty_table_has_no_page(spark, tmp_path):
    spark.createDataFrame([], "mancodigo string, sitp_count string").write.parquet(str(tmp_path / "indicator_snapshot.parquet"))
    assert indicator_jobs.publish_block_pages(spark, str(tmp_path)).collect() == []
