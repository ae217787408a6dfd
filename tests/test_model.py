from __future__ import annotations

import pytest

from ordersight.plans import model as MD
from ordersight.sources.tables import read_orders


@pytest.fixture(scope="module")
def fitted(spark, sf_dir):
    orders = read_orders(spark, sf_dir)
    return orders, MD.fit_failure_model(orders)


def test_held_out_auc_beats_chance(fitted):
    orders, m = fitted
    auc = MD.held_out_auc(m, orders)
    assert auc > 0.6, auc


def test_every_row_scored_once(fitted):
    orders, m = fitted
    scored = MD.score_orders(m, orders)
    assert scored.count() == orders.count()
    r = scored.agg({"failure_risk": "min"}).first()[0], scored.agg({"failure_risk": "max"}).first()[0]
    assert 0.0 <= r[0] <= r[1] <= 1.0


def test_factors_name_cash_on_delivery_risky(fitted):
    orders, m = fitted
    factors = {(d.trait, d.value): d.weight for d in MD.failure_factors(m, orders).collect()}
    pay = {v: w for (t, v), w in factors.items() if t == "payment_method"}
    assert max(pay, key=pay.get) == "Cash on Delivery"


def test_split_is_stable(spark, sf_dir):
    a = MD.order_traits(read_orders(spark, sf_dir)).where("held_out").select("order_id").distinct().count()
    b = MD.order_traits(read_orders(spark, sf_dir).repartition(7)).where("held_out").select("order_id").distinct().count()
    assert a == b and a > 0
