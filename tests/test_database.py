"""Test relational database loads using an embedded database."""

from datetime import timedelta

import pytest
from feedledger.sinks.database import Database
from tests.support import DAY, at, make_df, make_quote

NEXT_DAY = DAY + timedelta(1)
HISTORY = [
    make_quote(),
    make_quote(dt_referencia=at(DAY, 23.5)),
    make_quote(feed=2),
    make_quote(feed=3),
    make_quote(day=None, no_moeda=None),
]


@pytest.fixture
def history(spark):
    return make_df(spark, "stored_quotes", HISTORY)


def staging(spark, *rows):
    defaults = {
        "run_date": DAY,
        "dt_referencia": DAY,
        "dt_execucao_dag": at(DAY, 17),
        "tx_venda": 16625.1234,
    }
    return make_df(spark, "staged_quotes", [{**defaults, **row} for row in rows])


def test_rejects_unknown_jdbc_dialect(spark):
    with pytest.raises(ValueError, match="no dialect for 'other'"):
        Database(spark, "jdbc:other:quotes")
