"""Decoding of raw message values and keys, and the wire jobs built on it."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from login_watch.functions.keys import int_from_key, key_hex, login_json, pair_key
from login_watch.sources import tables

OK, TOMB, BAD = "ok", "tombstone", "malformed"

# Message values as producers might send them, including deliberately broken ones made
# up for this test: (value bytes, status, (user_id, ip, result) when ok).
CASES = [
    (None, TOMB, None),
    (b"", TOMB, None),
    (b"   ", TOMB, None),
    (b"null", TOMB, None),
    (b"{}", OK, (None, None, None)),
    (b'{"userId":7}', OK, (None, None, None)),
    (b'{"user_id":7,"ip":"a","result":"SUCCESS","x":1}', OK, (7, "a", "SUCCESS")),
    (b'{"user_id":"7"}', OK, (7, None, None)),
    (b'{"user_id":7.0}', OK, (7, None, None)),
    (b'{"user_id":-1e3}', OK, (-1000, None, None)),
    (b"{'user_id':7}", OK, (7, None, None)),
    (b"{user_id:7}", OK, (7, None, None)),
    (b'{"user_id":7/*c*/}', OK, (7, None, None)),
    (b'{"user_id":7} // a comment after the object', OK, (7, None, None)),
    (b'/* before */ {"user_id":7} /* after */', OK, (7, None, None)),
    (b'{"user_id":1,"user_id":2}', OK, (2, None, None)),
    (b'{"ip":12}', OK, (None, "12", None)),
    (b'{"user_id":7}] trailing', BAD, None),
    (b'{"ip":12,"note":"see ip:99"}', OK, (None, "12", None)),
    (b'{"ip":12,"x":{"ip":34}}', OK, (None, "12", None)),
    (b'{"ip":10.0.0.1}', OK, (None, "10.0.0.1", None)),
    (b'{"ip":"a:b,c","result":FAILURE}', OK, (None, "a:b,c", "FAILURE")),
    (b'{"result":FAILURE/*c*/}', OK, (None, None, "FAILURE")),
    (b'{"user_id":7,"ip":[a,b]}', BAD, None),
    (b'{"user_id":7,"x":[1,2]}', OK, (7, None, None)),
    (b'{"ip":1.50}', OK, (None, "1.50", None)),
    (b'{"ip":true}', OK, (None, "true", None)),
    (b'{"result":"failure"}', OK, (None, None, None)),
    (b'{"result":0}', OK, (None, None, None)),
    (b'{"result":FAILURE}', OK, (None, None, "FAILURE")),
    (b'{"result":FAILURE,"user_id":6847,"ip":"172.22.20.32"}', OK, (6847, "172.22.20.32", "FAILURE")),
    (b'{"user_id":-2147483648,"ip":"a, b, c"}', OK, (-2147483648, "a, b, c", None)),
    (b'{\n  "user_id": 5,\n  "ip": "x"\n}', OK, (5, "x", None)),
    (b'\xef\xbb\xbf{"user_id":7}', OK, (7, None, None)),
    (b'{"user_id":1,"ip":"10.0.\xff\xfe.1"}', OK, (1, "10.0.��.1", None)),
    (b'{"user_id":7.5}', BAD, None),
    (b'{"user_id":2147483648}', BAD, None),
    (b'{"user_id":true}', BAD, None),
    (b'{"user_id":"abc"}', BAD, None),
    (b'{"ip":{"a":1}}', BAD, None),
    (b'{"ip":[1]}', BAD, None),
    (b'{"result":true}', BAD, None),
    (b'[{"user_id":7}]', BAD, None),
    (b"42", BAD, None),
    (b'{"user_id":7,', BAD, None),
    (b'{"user_id":7} trailing', BAD, None),
    (b'{"a":1},{"b":2}', BAD, None),
    (b'{"user_id":1,"user_id":2,"x":[1]}', OK, (2, None, None)),
    (b'{"a":{"b":1,"b":2},"ip":"q]"}', OK, (None, "q]", None)),
    (b'{"user_id":1,"x":[1]} {"user_id":2}', BAD, None),
    ('{"ip":"a\uffffb"}'.encode(), OK, (None, "a\uffffb", None)),
    ('{ip:\uffff,"x":[]}'.encode(), OK, (None, "\uffff", None)),
    (b'{"user_id":"7d"}', BAD, None),
    (b'{"user_id":"0x7"}', BAD, None),
    (b'{"user_id":"NaN"}', BAD, None),
    (b'{"user_id":".7e1"}', OK, (7, None, None)),
]


def test_keys_and_json(spark):
    rows = [(0, "a", "SUCCESS"), (1, None, None), (-2, 'q"', "FAILURE"), (2147483647, " x", None),
            (-2147483648, "Ä", None), (None, None, None)]
    df = spark.createDataFrame(rows, "user_id int, ip string, result string")
    out = df.select(
        key_hex().alias("h"), login_json().alias("j"), int_from_key(F.unhex(key_hex())).alias("back"),
        pair_key().alias("k"),
    ).collect()
    assert [r.h for r in out] == ["00000000", "00000001", "FFFFFFFE", "7FFFFFFF", "80000000", None]
    assert [r.back for r in out] == [0, 1, -2, 2147483647, -2147483648, None]
    assert [r.k for r in out] == ["0:a", "1:null", '-2:q"', "2147483647: x", "-2147483648:Ä", "null:null"]
    assert out[5].j == "{}"
    for r, src in zip(out, rows):
        want = {k: v for k, v in zip(["user_id", "ip", "result"], src) if v is not None}
        assert json.loads(r.j) == want
        assert list(json.loads(r.j)) == list(want)
