"""Reading, ordering and decoding of topics against plain Python."""

import json
from collections import Counter

import pyarrow.parquet as pq

from hourcast import schema as S
from hourcast.plans import feeds, forecasting, io, quality, reports
from tests import brute_force as R


def test_topic_is_read_from_a_position_on(spark, small_dir):
    stored = pq.read_table(f"{small_dir}/energy_msgs.parquet").to_pydict()
    texts = {i: payload.decode("utf-8", "replace") for i, payload in zip(stored["msg_id"], stored["payload"])}
    assert {r.msg_id: r.text for r in reports.read_topic_from_offset(spark, small_dir).collect()} == texts
    middle = sorted(texts)[len(texts) // 2]
    later = reports.read_topic_from_offset(spark, small_dir, "energy", middle).collect()
    assert {r.msg_id: r.text for r in later} == {i: text for i, text in texts.items() if i > middle}


def test_replay_order_ranks_by_instant_then_delivery(spark, small_dir):
    series = {}
    for msg_id, name, message in R.decoded_messages(f"{small_dir}/weather_msgs.parquet"):
        time = R.parse_time(message.get(S.WEATHER_TIME_KEY)) if message else None
        if time:
            series.setdefault(name, []).append((time, msg_id))
    ranks = {msg_id: (name, k) for name, rows in series.items() for k, (_, msg_id) in enumerate(sorted(rows), 1)}
    found = quality.weather_replay_order(spark, small_dir).collect()
    assert len(found) == len(ranks)
    assert {r.msg_id: (r.series_id, r.replay_rank) for r in found} == ranks


def test_serving_tables_lose_their_rows(spark, tiny_dir):
    expected = {"energy": (19, 0), "weather": (69, 0), "prediction": (3, 0)}
    for _ in range(2):
        found = io.reset_serving_tables(spark, tiny_dir)
        assert {r.table_name: (r.n_columns, r.n_rows) for r in found.collect()} == expected
        spark.createDataFrame([(1, None, 2.0)], S.prediction_table_schema()).write.insertInto("prediction")
        assert spark.table("prediction").count() == 1


def test_skipped_messages_by_lacking_field(spark, small_dir):
    b = forecasting.bundle(spark, small_dir)
    needed = {"price_actual", *b.columns}
    full = {"series_id": 1, "timestamp": "2020-01-01T00:00:00.000Z"} | {f.name: 1 for f in S.merged_table_schema() if f.name in needed}
    without = lambda *names: json.dumps({k: v for k, v in full.items() if k not in names})
    # Messages made up for the test: complete, lacking one or two fields, unreadable.
    one, other = sorted(needed)[:2]
    texts = [without(), without(one), without(one), without(one, other), without("series_id"), "no json", "", None]
    found = io.skipped_fields(spark.createDataFrame([(t,) for t in texts], "value string"), b)
    assert {(r.series_id, r.field): (r.n_skipped, r.n_alone) for r in found.collect()} == {
        (1, None): (3, 2), (1, one): (3, 2), (1, other): (1, 0), (None, None): (4, 4),
    }
    lacking = Counter()
    for row in feeds.join_feeds(spark, small_dir).collect():
        fields = [c for c in needed if row[c] is None]
        lacking.update((row.series_id, c) for c in [*fields, *([None] if fields else [])])
    assert {(r.series_id, r.field): r.n_skipped for r in io.skipped_merged_messages(spark, small_dir).collect()} == lacking
