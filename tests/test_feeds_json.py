"""Message payloads are read as standard JSON."""

import pytest

from hourcast import schema as S
from hourcast.sources import messages as M


# Payloads made up for the test.
@pytest.mark.parametrize(("payload", "is_object", "price"), [
    ('{"price actual": 1.5}', True, 1.5),
    ("{'price actual': 1.5}", False, None),
    ('{"price actual": "NaN"}', True, None),
    ('{"price actual": NaN}', False, None),
    ('[1]', False, None),
    ('{"price actual": 1.5} trailing', False, None),
    ('{"price actual": 1.5}{"price actual": 2}', False, None),
    ('{"price actual": 1.5}, {"price actual": 2}', False, None),
    ('{"price actual": 1.5}] x', False, None),
    ('{"price actual": 1.5, "generation waste": "much"}\n', True, 1.5),
    ('{"price actual": "high", "time": 5}', True, None),
    ("null", False, None),
    ("", False, None),
])
def test_payloads(spark, payload, is_object, price):
    rows = spark.createDataFrame([(1, 1, None, bytearray(payload.encode()))], "msg_id long, series_id long, sent_at timestamp, payload binary")
    row = M.decode(rows, S.ENERGY).select("is_object", f"p.`{S.ENERGY_TARGET}`").first()
    assert (row[0], row[1]) == (is_object, price)
