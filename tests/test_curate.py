"""Curated tables against a plain-Python decoding of the raw messages."""

import math

from hourcast.plans import feeds
from tests import brute_force as R


def test_curate_energy_matches_python(spark, small_dir):
    expected = R.curate_energy(small_dir)
    got = {(r.series_id, r.timestamp.replace(tzinfo=None)): r.asDict() for r in feeds.curate_energy(spark, small_dir).collect()}
    expected = {(s, ts.replace(tzinfo=None)): row for (s, ts), row in expected.items()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        for col, v in row.items():
            g = got[key][col]
            assert (g is None and v is None) or math.isclose(g, v, rel_tol=1e-12), (key, col, g, v)


def test_curated_keys_unique_and_joined(spark, tiny_dir):
    energy = feeds.curate_energy(spark, tiny_dir)
    weather = feeds.curate_weather(spark, tiny_dir)
    merged = feeds.join_feeds(spark, tiny_dir)
    for df in (energy, weather, merged):
        assert df.count() == df.select("series_id", "timestamp").distinct().count()
    assert len(weather.columns) == 69 and len(merged.columns) == 84
    assert merged.count() == energy.join(weather, ["series_id", "timestamp"]).count()


def test_odd_tables_curate(spark, data_root):
    odd = f"{data_root}/odd"
    energy = feeds.curate_energy(spark, odd)
    assert energy.count() == energy.select("series_id", "timestamp").distinct().count()
    assert feeds.join_feeds(spark, odd).count() > 0
