"""Round trips through CSV and JSON messages give the tables back exactly."""

from pyspark.sql import functions as F

from hourcast import schema as S
from hourcast.plans import feeds, io
from hourcast.sources import keyed


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_text_cast_back_equals_curated(spark, tiny_dir):
    text = io.csv_scan(spark, tiny_dir)
    assert all(t == "string" for _, t in text.dtypes) and text.columns == S.ENERGY_COLUMNS
    assert same_rows(io.schema_cast(spark, tiny_dir), feeds.curate_energy(spark, tiny_dir))


def test_topic_reading_resumes_after_committed_position(spark, tiny_dir):
    import tempfile

    from hourcast.plans import reports

    table = tempfile.mkdtemp(prefix="positions-") + "/positions"
    everything = reports.resume_topic(spark, tiny_dir, "energy", table)
    ids = sorted(r.msg_id for r in everything.select("msg_id").collect())
    first = everything.filter(F.col("msg_id") <= ids[len(ids) // 2])
    reports.commit_position(spark, table, "energy", first)
    rest = reports.resume_topic(spark, tiny_dir, "energy", table)
    assert sorted(r.msg_id for r in rest.select("msg_id").collect()) == ids[len(ids) // 2 + 1:]
    reports.commit_position(spark, table, "energy", rest)
    assert reports.resume_topic(spark, tiny_dir, "energy", table).count() == 0


def test_merges_rewrite_only_the_days_they_touch(spark, tmp_path):
    import datetime as dt
    import pathlib

    table, schema = str(tmp_path / "prices"), "series_id long, timestamp timestamp, predicted_price double"
    row = lambda day, hour, price: (1, dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc), price)
    merge = lambda rows, mode: keyed.merge(spark, table, spark.createDataFrame(rows, schema), mode)
    files = lambda: {path: path.stat().st_mtime_ns for path in pathlib.Path(table).glob("*/*.parquet")}
    found = lambda: sorted((r.timestamp.day, r.timestamp.hour, r.predicted_price) for r in keyed.current(spark, table, schema).collect())
    assert keyed.current(spark, table, schema).count() == 0
    merge([row(1, 0, 1.0), row(2, 0, 2.0), row(2, 23, 3.0)], "insert")
    before = files()
    for _ in range(2):
        merge([row(2, 0, 9.0), row(2, 5, 4.0), row(3, 0, 5.0)], "insert")
        assert found() == [(1, 0, 1.0), (2, 0, 2.0), (2, 5, 4.0), (2, 23, 3.0), (3, 0, 5.0)]
    merge([row(2, 0, 9.0)], "upsert")
    assert found() == [(1, 0, 1.0), (2, 0, 9.0), (2, 5, 4.0), (2, 23, 3.0), (3, 0, 5.0)]
    kept = {path: at for path, at in files().items() if before.get(path) == at}
    assert [path.parent.name for path in kept] == ["stored_day=2024-01-01"]
