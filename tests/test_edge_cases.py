"""Reports, search and intake on the small invented dealership of ``edge_data``."""

from __future__ import annotations

import functools
from decimal import Decimal

import pytest

from edge_data import frames
from forecourt.plans import logins


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def test_logins(spark, t):
    # Made-up login attempts.
    attempts = spark.createDataFrame(
        [(1, "rkim", "Pw1"), (2, "RKim", "pw1"), (3, " RKim", "Pw1"), (4, None, "Pw1"), (5, "TLO", "Pw2")],
        "request_id long, login string, password string")
    rows = {r.request_id: tuple(r)[1:] for r in logins.match_credentials(attempts, t["salespeople"]).collect()}
    assert rows == {1: (True, "RKim", "Rae", "Kim"), 2: (False, None, None, None),
                    3: (False, None, None, None), 4: (False, None, None, None),
                    5: (True, "tlo", "Tam", "Lo")}
