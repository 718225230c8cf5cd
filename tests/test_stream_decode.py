"""Message decoding and refusal reasons, checked against a plain-Python decoder."""

from __future__ import annotations

import pytest

import brute_force as B
from kennel.streaming import decode as D
from kennel.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_matches_brute_force(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    got = {(r.msg_partition, r.msg_offset): r.asDict()
           for r in D.decode(read_table(spark, tables_dir, "sale_messages")).collect()}
    msgs = B.load_messages(tables_dir)
    assert len(got) == len(msgs)
    for m in msgs:
        reason, values, iid = B.decode_message(m["msg_value"])
        g = got[(m["msg_partition"], m["msg_offset"])]
        assert g["reason"] == reason, (m["msg_value"], g["reason"], reason)
        if reason in (None, "invalid_date"):
            assert g["internal_id"] == iid
            for c in D.DECODED_FIELDS:
                assert g[c] == values[c], (c, g[c], values[c])


def test_decode_edge_cases(spark):
    # Made-up message values: each breaks one rule.
    import json
    base = {"internalId": 1}
    for f in D.MESSAGE_FIELDS:
        base[f.json] = {"int": 1, "decimal": 1.5}.get(f.kind, "x")
    base.update(saleDate="1/2/2020", productReleaseDate="01/02/2020", productExpiryDate=" 1/2/2020\t")

    def variant(**changes):
        d = dict(base)
        for k, v in changes.items():
            if v is ...:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)

    cases = [
        (variant(), None),
        (variant(customerEmail=None), None),
        (variant(customerEmail=...), None),
        (variant(unknownField=[1, 2]), None),
        (variant(customerAge="5"), "wrong_type"),
        (variant(customerAge=42.0), "wrong_type"),
        (variant(customerAge=2147483648), "wrong_type"),
        (variant(productPrice=12345678901.5), "wrong_type"),
        (variant(productPrice="1.5"), "wrong_type"),
        (variant(storeName=5), "wrong_type"),
        (variant(customerEmail=5), "wrong_type"),
        (variant(internalId="1"), "wrong_type"),
        (variant(storeName=None), "missing_field"),
        (variant(storeName=...), "missing_field"),
        (variant(internalId=...), "missing_field"),
        (variant(saleDate="2/30/2021"), "invalid_date"),
        (variant(saleDate="2021-01-05"), "invalid_date"),
        ('{"internalId": 1, "customerAge": ', "malformed"),
        ("[1, 2]", "malformed"),
        ("", "malformed"),
    ]
    rows = [(0, i, "k", v) for i, (v, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_key string, msg_value string")
    got = [r.reason for r in D.decode(df).orderBy("msg_offset").collect()]
    assert got == [want for _, want in cases]
    for (v, want) in cases:
        assert B.decode_message(v)[0] == want, v


def test_only_a_single_json_object_is_accepted(spark, sf0001):
    from pyspark.sql import functions as F

    from kennel.sources.tables import read_table
    from kennel.streaming.decode import decode

    good = decode(read_table(spark, sf0001, "sale_messages")).filter("reason is null").select("msg_partition", "msg_offset").first()
    row = read_table(spark, sf0001, "sale_messages").filter(
        (F.col("msg_partition") == good[0]) & (F.col("msg_offset") == good[1]))
    # Made-up damage to a valid message.
    for value in (F.concat("msg_value", F.lit(" xyz")), F.concat("msg_value", "msg_value"),
                  F.translate("msg_value", '"', "'"), F.regexp_replace("msg_value", '"saleQuantity":[0-9]+', '"saleQuantity":NaN')):
        assert decode(row.withColumn("msg_value", value)).first().reason == "malformed"
    assert decode(row).first().reason is None


def test_decimals_of_any_length_are_rounded_from_their_text(spark, sf0001):
    from decimal import Decimal

    from pyspark.sql import functions as F

    numbers = {"1.00499" + "9" * 42: "1.00", "1.005" + "0" * 45: "1.01", "-1.00500" + "0" * 40 + "1": "-1.01", "2.5e1": "25.00",
               "12.345": "12.35", "9999999999.99" + "4" * 40: "9999999999.99", "7": "7.00", "1e-60": "0.00"}
    good = D.decode(read_table(spark, sf0001, "sale_messages")).filter("reason is null").select("msg_partition", "msg_offset").first()
    row = read_table(spark, sf0001, "sale_messages").filter(
        (F.col("msg_partition") == good[0]) & (F.col("msg_offset") == good[1])).drop("msg_key")
    # The same message with made-up prices.
    priced = row.select("*", F.explode(F.array(*map(F.lit, numbers))).alias("msg_key")).withColumn(
        "msg_value", F.regexp_replace("msg_value", F.lit('"saleTotalPrice":[^,}]+'), F.concat(F.lit('"saleTotalPrice":'), "msg_key")))
    got = {r.msg_key: (r.reason, r.sale_total_price) for r in D.decode(priced).collect()}
    assert got == {text: (None, Decimal(want)) for text, want in numbers.items()}
