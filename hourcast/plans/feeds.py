"""Jobs that build the curated feed tables from the message topics.

Every job takes a session and the folder holding the tables
(``energy_msgs``, ``weather_msgs``, ``model_bundles``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hourcast import schema as S
from hourcast.operators import curate as CU
from hourcast.sources import messages as M


def curate_energy(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Curated hourly energy table: one row per series and hour, first delivery
    wins. With ``columns``, only they and the keys are parsed and returned."""
    return CU.curate_energy(M.read_topic(spark, data_dir, "energy"), columns)


def curate_weather(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Curated hourly weather table: outliers masked, calendar and temperature
    features added. ``columns`` as for ``curate_energy``."""
    return CU.curate_weather(M.read_topic(spark, data_dir, "weather"), columns)


def join_feeds(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Merged table: the curated feeds joined on series and hour (84 columns,
    or the keys and the given ones)."""
    if columns is None:
        return CU.join_feeds(curate_energy(spark, data_dir), curate_weather(spark, data_dir))
    columns = list(columns)
    energy = curate_energy(spark, data_dir, [c for c in columns if c in S.ENERGY_COLUMNS])
    weather = curate_weather(spark, data_dir, [c for c in columns if c in S.WEATHER_COLUMNS])
    return CU.join_feeds(energy, weather, [*S.KEYS, *columns])
