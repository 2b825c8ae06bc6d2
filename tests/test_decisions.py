"""Decision analyses with values worked out by hand; the order lines are made up for these tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from profitlens.plans import decisions
from profitlens.plans.star import build_star
from profitlens.schema import STAGING_COLUMNS, STAGING_SCHEMA

LINE = dict(
    order_date="2015-01-10", ship_date="2015-01-12", ship_mode="First Class", customer_id="C1", customer_name="Ada", segment="Consumer",
    country="US", city="Reno", state="NV", postal_code="1", region="West", product_id="P1", category="Office", sub_category="Paper",
    product_name="Pad", sales="10.00", quantity=1, discount="0.000", profit="1.00",
)


def _lines(spark, *changes):
    rows = [{**LINE, "row_id": i, "order_id": f"O{i}", **change} for i, change in enumerate(changes)]
    text = spark.createDataFrame([tuple(None if r[c] is None else str(r[c]) for c in STAGING_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in STAGING_COLUMNS))
    return text.selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in STAGING_SCHEMA])


def test_master_record_takes_usual_spellings_and_the_home_with_most_orders(spark):
    lines = _lines(
        spark, dict(order_id="A", customer_name="Ada "), dict(order_id="A", customer_name="Ada"), dict(order_id="A", customer_name="ADA", city="RENO "),
        dict(order_id="B", city="Austin", state="TX", region="Central", customer_name="Bea"), dict(order_id="B", city="austin", state="TX", region="Central", customer_name="Bea"),
        dict(order_id=None, city="Waco", state="TX", region="Central"), dict(customer_id="C2", city=None, order_id="D", segment=None), dict(customer_id=None),
    )
    found = {r.customer_id: tuple(r)[1:] for r in decisions.customer_master(lines).collect()}
    assert found == {
        # Austin and Reno have one order each, and Austin comes first; both of its spellings occur once, and lower case is greater.
        "C1": ("Ada", "Consumer", "US", "austin", "TX", "Central", 3, 2),
        "C2": ("Ada", None, None, None, None, None, 0, 1),
    }
    again = decisions.customer_master(lines.unionAll(lines.where("order_id = 'A'"))).where("customer_id = 'C1'").first()
    assert (again.location_count, again.order_count) == (3, 2)


def test_baskets_count_the_rest_of_each_order_once(spark):
    loss = dict(product_id="L", product_name="Lamp", profit="-5.00")
    star = build_star(_lines(
        spark, dict(order_id="A", **loss), dict(order_id="A", **loss, quantity=2), dict(order_id="A", profit="12.00"), dict(order_id="A", product_id="P2", profit=None),
        dict(order_id="B", **loss), dict(order_id="C", profit="99.00"), dict(order_id=None, **loss),
    ))
    assert [tuple(r) for r in decisions.loss_leader_baskets(star).collect()] == [("L", "Lamp", 2, Decimal("-15.00"), Decimal("12.00"), 1)]
    plan = decisions.loss_leader_baskets(star)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # the product names; no product meets another


def test_effects_add_up_to_the_change(spark):
    year = lambda y, **other: dict(order_date=f"{y}-03-01", ship_date=f"{y}-03-02", **other)
    star = build_star(_lines(
        spark, year(2015, sales="100.00", profit="20.00"), year(2015, category="Tools", product_id="T", sales="100.00", profit="10.00"),
        year(2017, sales="300.00", profit="30.00"), year(2017, category="Tools", product_id="T", sales="100.00", profit="20.00"), year(2017, category="New", product_id="N", sales="0.00", profit="-3.00"),
    ))
    found = {r.category: r for r in decisions.profit_change_drivers(star).collect()}
    assert {c: (r.year, r.prior_year, float(r.profit_change)) for c, r in found.items()} == {"Office": (2017, 2015, 10), "Tools": (2017, 2015, 10), "New": (2017, 2015, -3)}
    assert (found["Office"].growth_effect, found["Office"].mix_effect, found["Office"].margin_effect) == pytest.approx((20, 20, -30))
    assert (found["New"].growth_effect, found["New"].mix_effect, found["New"].margin_effect) == (0, -3, 0)
    for r in found.values():
        assert r.growth_effect + r.mix_effect + r.margin_effect == pytest.approx(float(r.profit_change))


def test_a_line_that_lands_on_zero_is_no_loss(spark):
    # At a cap of 0.2 sales rise from 60 to 80, so the profit of -20 becomes exactly 0; at 0.1 it becomes 10.
    star = build_star(_lines(spark, dict(sales="60.00", discount="0.400", profit="-20.00"), dict(sales="60.00", discount="0.400", profit="-20.01"), dict(discount="1.000", profit="-1.00"), dict(discount=None, profit="-1.00")))
    found = {str(r.discount_cap): tuple(r)[3:] for r in decisions.discount_cap_simulation(star).collect()}
    assert found["0.200"] == (2, Decimal("-42.01"), pytest.approx(40), 4, 3)
    assert found["0.100"] == (2, Decimal("-42.01"), pytest.approx(60), 4, 2)
    assert found["0.400"] == (0, Decimal("-42.01"), 0, 4, 4)
