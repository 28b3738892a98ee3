import json

import pytest
from pyspark.sql import functions as F

from blockreach.plans import indicator_jobs, refresh_jobs
from blockreach.sources import indicator_csv
from conftest import data_dir

COLS = "mancodigo string, barrio string, estrato string, note string, sitp_count string, " \
       "sitp_score string, parques_count string, parques_score string"

# Made-up indicator rows for the tests, with the kinds of damage seen in real
# snapshots: junk numbers, quotes, commas, line breaks, accents, empty text.
ROWS = [
    ("001", "Chapinero", "4", 'dijo "hola", luego\nse fue', "12", "3", "2", "1"),
    ("002", "Suba", "", None, "x", "5", " 7", "2"),
    ("002", "Suba", "", None, "1e2", "5", "3.0", "N/A"),
    ("010 ", "Bosa", "1", "ñandú, árbol", "", None, "07", "٣"),
    ("00000000000", None, None, "", "60", "4", "5", "5"),
    ("100", "Kennedy", "2", None, "51", "1", "3", "4"),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, COLS)


def test_csv_round_trip(spark, table, tmp_path):
    path = indicator_csv.write_csv(table, str(tmp_path / "snap"))
    back = indicator_csv.read_csv_text(spark, path)
    assert back.columns == list(table.columns)
    assert sorted(back.collect(), key=str) == sorted(table.collect(), key=str)
    with pytest.raises(FileExistsError):
        indicator_csv.write_csv(table, path)
    with pytest.raises(FileNotFoundError):
        indicator_csv.read_csv_text(spark, str(tmp_path / "missing"))


def test_typed_reading_by_name(spark, table):
    shuffled = table.select("sitp_score", "mancodigo", "parques_count", "note")
    typed = indicator_csv.typed(shuffled).collect()
    assert typed[0].mancodigo == "001" and typed[0].sitp_score == 3 and typed[0].parques_count == 2
    got = {r.mancodigo + str(i): r for i, r in enumerate(indicator_csv.typed(table).collect())}
    assert got["0021"].sitp_count is None and got["0021"].parques_count == 7
    assert got["0022"].sitp_count == 100 and got["0022"].parques_count == 3 and got["0022"].parques_score is None
    assert got["010 3"].parques_count == 7 and got["010 3"].parques_score is None


def test_browse_pages_tile_the_filtered_table(table):
    full = indicator_jobs.browse(table, limit=100, offset=0, min_sitp=10, min_parques=2).collect()
    assert [r.mancodigo for r in full] == ["00000000000", "001", "002", "100"]
    assert {r.total for r in full} == {4}
    assert [r.position for r in full] == [1, 2, 3, 4]
    page = indicator_jobs.browse(table, limit=2, offset=1, min_sitp=10, min_parques=2).collect()
    assert [r.position for r in page] == [2, 3]
    assert [r.mancodigo for r in page] == ["001", "002"]
    assert indicator_jobs.browse(table, limit=5, offset=50).collect() == []
    assert len(indicator_jobs.browse(table.drop("parques_count"), limit=10, min_parques=3).collect()) == 6
    assert len(indicator_jobs.browse(table, limit=10, min_sitp=0).collect()) == 4


@pytest.mark.parametrize("kwargs", [{"limit": 0}, {"limit": 5001}, {"offset": -1}])
def test_browse_rejects_bad_paging(table, kwargs):
    with pytest.raises(ValueError):
        indicator_jobs.browse(table, **kwargs)


def test_top_orders_fully_and_handles_missing_columns(table):
    rows = indicator_jobs.top(table, n=10).collect()
    assert [r.rank for r in rows] == list(range(1, 7))
    assert rows[0].mancodigo == "00000000000" and rows[0].total_score == 9.0
    assert rows[-1].total_score is None
    no_parks = indicator_jobs.top(table.drop("parques_score", "parques_count"), n=3).collect()
    assert all(r.parques_count is None and r.parques_score == 0 for r in no_parks)
    for bad in (0, 101):
        with pytest.raises(ValueError):
            indicator_jobs.top(table, n=bad)


def test_top_many_equals_single_requests(table):
    many = indicator_jobs.top_many(table, n=3).collect()
    for setting, ws, wp in indicator_jobs.WEIGHT_SETTINGS:
        single = indicator_jobs.top(table, n=3, w_sitp=ws, w_parques=wp).collect()
        mine = [r for r in many if r.setting == setting]
        assert [(r.rank, r.mancodigo, r.total_score) for r in mine] == [
            (r.rank, r.mancodigo, r.total_score) for r in single]


def test_one_row_per_code_is_deterministic(spark):
    prev = spark.createDataFrame([("a", "x", "1", None), ("a", "y", "1", None), ("b", None, None, "n")],
                                 "mancodigo string, barrio string, estrato string, note string")
    rows = {r.mancodigo: r for r in refresh_jobs.one_row_per_code(prev).collect()}
    assert rows["a"].barrio == "y" and rows["b"].note == "n"


def test_further_columns_are_carried(spark):
    prev = spark.createDataFrame([("001", "n1", 7.5, "9"), ("001", "n1", 8.5, "9")], "mancodigo string, barrio string, density double, sitp_count string")
    blocks = spark.createDataFrame([(1, "001"), (2, "002")], "objectid bigint, mancodigo string")
    out = refresh_jobs.align(blocks, prev)
    assert "sitp_count" not in out.columns
    assert {(r.objectid, r.density) for r in out.collect()} == {(1, 8.5), (2, None)}


def test_align_keeps_every_block_row(spark):
    prev = spark.createDataFrame([("001", "n1", "3", "old"), ("002", "n2", "1", None), ("002", "n2", "1", None)],
                                 "mancodigo string, barrio string, estrato string, note string")
    blocks = spark.createDataFrame([(1, "002"), (2, "003"), (3, None), (4, "002")], "objectid bigint, mancodigo string")
    out = {r.objectid: r for r in refresh_jobs.align(blocks, prev).collect()}
    assert len(out) == 4
    assert out[1].note is None and out[1].barrio == "n2" and out[2].barrio is None and out[3].barrio is None


def test_json_records_keep_nulls(spark):
    d = data_dir("sf0.001")
    rows = indicator_jobs.indicator_rows_json(spark, d).collect()
    snap = indicator_jobs.snapshot(spark, d).collect()
    assert len(rows) == len(snap)
    for r in rows:
        rec = json.loads(r.record)
        assert set(rec) == {"mancodigo", "barrio", "estrato", "note", "sitp_count", "sitp_score",
                            "parques_count", "parques_score"}
        assert rec["mancodigo"] == r.mancodigo


def test_snapshot_jobs_on_landed_table(spark):
    d = data_dir("sf0.01")
    n = indicator_jobs.snapshot(spark, d).count()
    hist = indicator_jobs.snapshot_score_histogram(spark, d).collect()
    for layer in ("sitp", "parques"):
        assert sum(r.rows for r in hist if r.layer == layer) == n
    total = indicator_jobs.filtered_total(spark, d).first().total
    assert indicator_jobs.browse_blocks(spark, d).select("total").distinct().collect() in ([], [(total,)])
    written = indicator_jobs.write_indicator_csv(spark, d)
    original = indicator_csv.indicator_text(indicator_jobs.snapshot(spark, d))
    assert written.exceptAll(original).count() == 0 and original.exceptAll(written).count() == 0
    keys = indicator_jobs.validate_snapshot_keys(spark, d).collect()
    assert all(r.copies >= 2 and (r.conflict == (r.variants > 1)) for r in keys)


def test_refresh_is_repeatable(spark):
    d = data_dir("sf0.001")
    first = refresh_jobs.refresh_indicators(spark, d)
    second = refresh_jobs.refresh_indicators(spark, d)
    assert first.count() == refresh_jobs.blocks(spark, d).count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    codes = first.where(F.col("mancodigo").isNull()).collect()
    assert all(r.sitp_count == 0 and r.parques_count == 0 for r in codes)


def test_counts_end_where_the_text_ends_and_are_exact(spark):
    from blockreach.functions.numbers import parse_count

    texts = ["12", "12\n", "12\u0085", "12\u2028", "9007199254740993", "3.0", "1e2", "3.5", "99999999999999999999", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(parse_count(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12, None, None, None, 9007199254740993, 3, 100, None, None, None]


def test_whole_numbers_keep_every_digit(spark):
    from blockreach.functions.numbers import parse_count, parse_score

    cases = {
        "9007199254740993.0": 9007199254740993, "9007199254740993": 9007199254740993, "-9223372036854775808": -(2**63), "9223372036854775808": None, "92233720368547758.07e2": 2**63 - 1,
        "3.00000000000000000000001": None, "0.0": 0, "0e99999999999": 0, "1e-1": None, "120e-1": 12, "000120.50e1": 1205, "1e18": 10**18, "1e19": None, "1e99999999999": None, "+7": 7, " 12\t": 12, "1.": None, "": None, "-0.0": 0,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", parse_count(F.col("t")).alias("n"), parse_score(F.col("t")).alias("s")).collect()
    assert {r.t: r.n for r in rows} == cases
    assert {r.t: r.s for r in rows} == {t: n if n is not None and -(2**31) <= n < 2**31 else None for t, n in cases.items()}


def test_views_are_read_by_name(spark):
    from pyspark.errors import AnalysisException
    from blockreach.sources.views import scan_view

    spark.createDataFrame([(i, f"t{i}", None) for i in range(30, 0, -1)], "id long, title string, cover string").createOrReplaceTempView("shown")
    assert [tuple(r) for r in scan_view(spark, "shown", ["title", "cover"], 2).collect()] == [("t1", None), ("t2", None)]
    assert scan_view(spark, "shown").columns == ["id", "title", "cover"] and scan_view(spark, "shown").count() == 20
    for view, columns in (("missing", ["*"]), ("shown", ["missing"])):
        with pytest.raises(AnalysisException):
            scan_view(spark, view, columns)
