"""REST-half jobs against brute-force versions computed row by row in Python."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows
from plain_rules import boolean, double, fields_of, integer, struct, text, timestamp, utc

from rivulet.plans import registry

RECORD = [("vehicle_id", text), ("vendor_id", text), ("plate", text), ("status", text),
          ("model_year", integer), ("seats", integer), ("fuel", text), ("wheelchair", boolean),
          ("updated_at", lambda v: timestamp(text(v))), ("zone_id", integer), ("name", text),
          ("borough", text), ("centroid", lambda v: struct(v, [("lat", double), ("lon", double)]))]


def body_records(body):
    """Records of a body, or None when it is not one JSON array or object."""
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    if isinstance(value, list):
        items = value
    elif isinstance(value, dict):
        items = value["data"] if isinstance(value.get("data"), list) else [value]
    else:
        return None
    return [fields_of(item if isinstance(item, dict) else None, RECORD) for item in items]


def responses(data_dir):
    out = []
    for r in pq.read_table(f"{data_dir}/api_responses.parquet").to_pylist():
        r["fetched_at"] = utc(r["fetched_at"])
        ok = 200 <= r["status_code"] <= 299
        r["records"] = body_records(r["body"]) if ok else None
        r["success"] = ok and r["records"] is not None
        out.append(r)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, responses(data_dir)


def records(resps):
    return [(r, i, rec) for r in resps if 200 <= r["status_code"] <= 299 and r["records"]
            for i, rec in enumerate(r["records"])]


def test_response_records(spark, case):
    data_dir, resps = case
    expected = [(r["response_id"], r["source_name"], r["fetched_at"], i, *rec) for r, i, rec in records(resps)]
    assert_same_rows(registry.api_response_records(spark, data_dir).collect(), expected)


def test_fetch_failures(spark, case):
    data_dir, resps = case
    expected = [(r["response_id"], r["source_name"], r["fetched_at"], r["status_code"],
                 "http_status" if not 200 <= r["status_code"] <= 299 else "unparseable")
                for r in resps if not r["success"]]
    assert_same_rows(registry.api_fetch_failures(spark, data_dir).collect(), expected)


def _latest(resps, key):
    best = {}
    for r in resps:
        if r["success"]:
            k = key(r)
            if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
                best[k] = r
    return best


def _entries(data_dir):
    for e in pq.read_table(f"{data_dir}/api_sources.parquet").to_pylist():
        d = e["destination"]
        if None not in (e["base_url"], e["relative_url"], d) and None not in (d["path"], d["file_name"]):
            yield e["base_url"].removesuffix("/") + "/" + e["relative_url"].removeprefix("/"), d


def test_vehicle_and_zone_registries(spark, case):
    data_dir, resps = case
    best_v, best_z = {}, {}
    for r, i, rec in records(resps):
        order = (r["fetched_at"], r["response_id"], i)
        if rec[0] is not None and (rec[0] not in best_v or order > best_v[rec[0]][0]):
            best_v[rec[0]] = (order, (*rec[:9], r["response_id"]))
        if rec[9] is not None and (rec[9] not in best_z or order > best_z[rec[9]][0]):
            c = rec[12]
            best_z[rec[9]] = (order, (rec[9], rec[10], rec[11], c[0] if c else None, c[1] if c else None))
    registry_rows = [row for _, row in best_v.values()]
    assert_same_rows(registry.vehicle_registry_upsert(spark, data_dir).collect(), registry_rows)
    counts = defaultdict(lambda: [0, 0])
    for row in registry_rows:
        counts[(row[1], row[3])][0] += 1
        counts[(row[1], row[3])][1] += 1 if row[7] is True else 0
    assert_same_rows(registry.vehicle_registry_gold(spark, data_dir).collect(),
                     [(v, s, n, w) for (v, s), (n, w) in counts.items()])
    assert_same_rows(registry.zone_registry_snapshot(spark, data_dir).collect(), [r for _, r in best_z.values()])


def test_vehicle_registry_history(spark, case):
    data_dir, resps = case
    sightings = defaultdict(dict)
    for r, i, rec in sorted(records(resps), key=lambda x: (x[0]["fetched_at"], x[0]["response_id"], x[1])):
        if rec[0] is not None:
            sightings[rec[0]][r["fetched_at"]] = (rec[1], rec[3])
    expected = []
    for vehicle, seen in sightings.items():
        periods = []
        for at, state in seen.items():
            if periods and periods[-1][0] == state:
                periods[-1][2] += 1
            else:
                periods.append([state, at, 1])
        ends = [start for _, start, _ in periods[1:]] + [None]
        expected += [(vehicle, *state, start, end, n) for (state, start, n), end in zip(periods, ends, strict=True)]
    assert_same_rows(registry.vehicle_registry_history(spark, data_dir).collect(), expected)


def test_source_freshness(spark, case):
    from helpers import duck_rows
    data_dir, resps = case
    expected = []
    for name in {r["source_name"] for r in resps}:
        rs = [r for r in resps if r["source_name"] == name]
        ok = [r["fetched_at"] for r in rs if r["success"]]
        last_ok = max(ok) if ok else None
        expected.append((name, len(rs), sum(not r["success"] for r in rs), max(r["fetched_at"] for r in rs), last_ok,
                         sum(not r["success"] and (last_ok is None or r["fetched_at"] > last_ok) for r in rs)))
    got = registry.api_source_freshness(spark, data_dir).collect()
    assert_same_rows(got, expected)
    assert_same_rows(got, duck_rows(data_dir, registry.SOURCE_FRESHNESS_SQL))
