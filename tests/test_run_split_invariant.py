"""However messages are split across runs, streamed gold equals the batch aggregate."""

import datetime as dt
import json

from helpers import assert_same_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_product_streams import SPEC, publish

from rivulet.plans.product import ProductLocations, ProductPipeline
from rivulet.sources.topics import FileTopic

BASE = dt.datetime(2024, 3, 1, 10, 0)

# Messages made up for this test: a few vendors (one missing), pickups over a
# few windows, zero and negative amounts, optional tips, and unreadable payloads.
message = st.one_of(
    st.builds(
        lambda vendor, minute, fare, distance, tip: json.dumps({
            k: v for k, v in {
                "vendor_id": vendor,
                "pickup_datetime": (BASE + dt.timedelta(minutes=minute)).isoformat(),
                "dropoff_datetime": (BASE + dt.timedelta(minutes=minute + 7)).isoformat(),
                "fare_amount": fare, "trip_distance": distance, "tip_amount": tip}.items()
            if v is not None}),
        st.sampled_from(["1", "2", None]), st.integers(-30, 45), st.integers(-2, 30),
        st.integers(-1, 9), st.one_of(st.none(), st.integers(0, 5))),
    st.sampled_from(["not json", "[]", "null"]))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(messages=st.lists(message, min_size=1, max_size=25), cuts=st.lists(st.integers(0, 25), max_size=2))
def test_gold_is_independent_of_how_runs_split_the_input(spark, tmp_path_factory, messages, cuts):
    root = tmp_path_factory.mktemp("split")
    topic = FileTopic(str(root / "topic"))
    product = ProductPipeline(spark, SPEC, topic, ProductLocations.under(str(root / "lake")))
    bounds = sorted({min(c, len(messages)) for c in cuts} | {0, len(messages)})
    for start, end in zip(bounds, bounds[1:]):
        publish(spark, topic, messages[start:end], start)
        product.refresh()
    product.refresh()
    assert product.read_bronze().count() == len(messages)
    assert_same_rows(product.read_gold().collect(), product.backfill().collect())
