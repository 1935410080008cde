"""Permissive parsing of generated payloads agrees with the plain-Python rules."""

import json

from helpers import assert_same_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from plain_rules import double, fields_of, integer, json_object, text

from rivulet.functions.payload import parse_payload

DDL = "name STRING, count INT, amount DOUBLE"
FIELDS = [("name", text), ("count", integer), ("amount", double)]

# Values of every JSON kind, made up for this test, including ones of the
# wrong type for each declared field.
scalar = st.one_of(st.none(), st.booleans(), st.integers(-3_000_000_000, 3_000_000_000),
                   st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 2)),
                   st.text(alphabet="abcXYZ 12.", max_size=6))
value = st.one_of(scalar, st.lists(st.integers(0, 9), max_size=2),
                  st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 9), max_size=2))
key = st.sampled_from(["name", "count", "amount", "Name", "COUNT", "extra"])
payload = st.one_of(
    st.dictionaries(key, value, max_size=5).map(lambda d: json.dumps(d).encode()),
    st.sampled_from([b"", b"null", b"[1]", b'{"name": "x"', b"\xff\xfe{}", b'{"name": "\xc3\x28"}']))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(payloads=st.lists(payload, min_size=1, max_size=60))
def test_generated_payloads(spark, payloads):
    df = spark.createDataFrame([(bytearray(p),) for p in payloads], "value BINARY")
    got = df.select(parse_payload(df.value, DDL).alias("r")).select("r.*").collect()
    expected = [fields_of(json_object(p), FIELDS) for p in payloads]
    assert_same_rows(got, expected)
