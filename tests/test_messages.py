"""Decoding and encoding messages: each rejection reason, defaults, and an exact round trip."""

from __future__ import annotations

import json

import pytest

from incidentflow.operators import messages
from incidentflow.schema import MESSAGE_SCHEMA

# A well-formed incident message; made up for the test.
GOOD = {
    "ID": 2, "Case_Number": "ZZ000002", "Date": "2022-07-08T23:59:59", "Block": "002XX W SAMPLE ST", "IUCR": "0820",
    "Primary_Type": "THEFT", "Description": 'SMALL, "RETAIL"', "Location_Description": "", "Arrest": True,
    "Domestic": False, "Beat": 1832, "District": 18, "Ward": None, "Community_Area": None, "FBI_Code": "06",
    "X_Coordinate": None, "Y_Coordinate": None, "Year": 2022, "Updated_On": "2023-10-02T16:51:37",
    "Latitude": None, "Longitude": None, "Location": "",
}


def variant(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, ensure_ascii=False).encode()


CASES = [
    (None, "null_value"),
    (b"\x80\x81{}", "not_utf8"),
    (b"{bad", "not_json_object"),
    (b"", "not_json_object"),
    (b"null", "not_json_object"),
    (b"[]", "not_json_object"),
    (variant()[:-5], "not_json_object"),
    (variant() + b" trailing", "not_json_object"),
    (variant(Extra=1), "unknown_key"),
    (variant(Date=KeyError), "bad_date"),
    (variant(Date=None), "bad_date"),
    (variant(Date="2022-07-08T23:59:59.5"), "bad_date"),
    (variant(Date="2022-07-08T23:59:59Z"), "bad_date"),
    (variant(Date="2022-02-30T10:00:00"), "bad_date"),
    (variant(Updated_On="yesterday"), "bad_date"),
    (variant(District="18"), "wrong_type"),
    (variant(ID="2"), "wrong_type"),
    (variant(Beat=7.9), "wrong_type"),
    (variant(Ward=3000000000), "wrong_type"),
    (variant(Arrest="true"), "wrong_type"),
    (variant(Arrest=1), "wrong_type"),
    (variant(Latitude="41.9"), "wrong_type"),
    (variant(Block=5), "wrong_type"),
    (variant(Block=["X"]), "wrong_type"),
    (variant(District={"Ward": 3}), "wrong_type"),
    (variant(X_Coordinate=2**70), "wrong_type"),
    (variant(ID=2**63), "wrong_type"),
    (variant(Date=20220708), "bad_date"),
    (variant(Updated_On=True), "bad_date"),
    (variant(**{"Arrest: BOOLEAN, Ward": 5}), "unknown_key"),
    (variant(**{"ward": 5}), "unknown_key"),
    (variant(**{"": 5}, Date=None), "unknown_key"),
    (variant()[:-1] + b', "ID": 3}', "not_json_object"),
    (variant(), None),
    (variant(ID=KeyError, Beat=KeyError, Year=KeyError, Arrest=KeyError, Domestic=KeyError, Ward=KeyError), None),
    (variant(ID=2**40, Latitude=41, Longitude=-87.5), None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(None, v, "crime", 0, i, None, 0) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return {r["offset"]: r for r in messages.classify_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(classified, i):
    assert classified[i]["reason"] == CASES[i][1]
    assert classified[i]["reason"] in (None, *messages.REJECT_REASONS)


def test_missing_fields_take_defaults(classified):
    row = classified[len(CASES) - 2]
    assert (row["id"], row["beat"], row["year"], row["arrest"], row["domestic"], row["ward"]) == (0, 0, 0, False, False, None)


def test_typed_values(classified):
    row = classified[len(CASES) - 1]
    assert row["id"] == 2**40 and row["latitude"] == 41.0 and row["longitude"] == -87.5
    good = classified[len(CASES) - 3]
    assert good["description"] == 'SMALL, "RETAIL"' and good["location_description"] == "" and good["district"] == 18


def test_rejects_and_accepted_partition_the_topic(spark, medium):
    from incidentflow.plans import topic_jobs

    accepted = topic_jobs.decode_json(spark, medium).select("partition", "offset")
    rejected = topic_jobs.message_rejects(spark, medium).select("partition", "offset")
    everything = topic_jobs.topic(spark, medium).select("partition", "offset")
    assert accepted.intersect(rejected).count() == 0
    assert accepted.count() + rejected.count() == everything.count()


def test_plain_messages_are_judged_like_spaced_ones(spark):
    changes = [
        {}, {"ID": 10**18}, {"ID": 10**19}, {"Beat": 2**31}, {"Beat": 2**31 - 1}, {"Beat": 1.0}, {"Beat": None}, {"Beat": KeyError}, {"Location": KeyError}, {"Block": "É\\"},
        {"District": "18"}, {"Ward": True}, {"Arrest": "true"}, {"Latitude": 38, "Longitude": -90.473696377}, {"Latitude": 1e-30}, {"Latitude": "38.1"}, {"Date": None}, {"Extra": 1}, {"Block": 5},
    ]
    spaced = [variant(**{"Description": "RETAIL", **change}) for change in changes]
    plain = [json.dumps(json.loads(value), ensure_ascii=False, separators=(",", ":")).encode() for value in spaced]
    found = []
    for values in (spaced, plain):
        rows = [(None, value, "crime", 0, i, None, 0) for i, value in enumerate(values)]
        found.append(sorted(map(tuple, messages.classify_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()), key=lambda row: row[1]))
    assert found[0] == found[1]
