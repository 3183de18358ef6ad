"""Upserts replace, never add; rewrites of an index replace documents."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from incidentflow.session import checkpoint_root
from incidentflow.sinks import search
from incidentflow.sinks.document_index import DocumentIndex, bulk_lines


def folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_index_rewrite_replaces_documents(spark):
    index = DocumentIndex(spark, folder(spark, "index"), "location")
    docs = spark.createDataFrame([("d1", '{"location":{"lat":1.0,"lon":2.0}}'), ("d2", "{}")], "doc_id string, document string")
    index.write_batch(docs, 0)
    index.write_batch(docs, 0)
    index.write_batch(spark.createDataFrame([("d1", "{}")], "doc_id string, document string"), 1)
    got = sorted((r["doc_id"], r["document"]) for r in index.read().collect())
    assert got == [("d1", "{}"), ("d2", "{}")]


def test_bulk_lines(spark):
    docs = spark.createDataFrame([("crime-0-1", '{"location":{"lat":null,"lon":null}}')], "doc_id string, document string")
    assert [r[0] for r in bulk_lines(docs, "location").collect()] == [
        '{"index":{"_index":"location","_id":"crime-0-1"}}',
        '{"location":{"lat":null,"lon":null}}',
    ]


class StandIn:
    """Plays the search server: busy for some documents at first, out of reach once, and strict about one of them."""

    def __init__(self):
        self.requests: list[list[str]] = []

    def __call__(self, body: str) -> str:
        documents = body.splitlines()[1::2]
        self.requests.append(documents)
        if len(self.requests) == 2:
            raise ConnectionResetError
        busy = {"status": 429} if len(self.requests) == 1 else {"status": 201}
        status = {"good": {"status": 201}, "bad": {"status": 400, "error": {"reason": "no point"}}, "unlucky": busy, "late": busy}
        return json.dumps({"items": [{"index": status[document]} for document in documents]})


def test_only_failed_documents_are_sent_again(monkeypatch):
    monkeypatch.setattr(search, "sleep", lambda _: None)
    server = StandIn()
    assert search.send(["a"] * 4, ["good", "unlucky", "bad", "late"], server) == [None, None, "no point", None]
    assert server.requests == [["good", "unlucky", "bad", "late"], ["unlucky", "late"], ["unlucky", "late"]]

    def unreachable(body):
        raise TimeoutError

    with pytest.raises(ConnectionError):
        search.send(["a"], ["good"], unreachable, retries=2)


def test_outcomes_of_delivered_documents(spark):
    def post(body):
        actions, documents = body.splitlines()[::2], body.splitlines()[1::2]
        assert all(json.loads(action)["index"]["_index"] == "points" for action in actions)
        return json.dumps({"items": [{"index": {"status": 400, "error": {"reason": "odd"}} if int(d) % 2 else {"status": 200}} for d in documents]})

    docs = spark.range(2500).selectExpr("int(id % 3) AS partition", "id AS offset", "concat('d', id) AS doc_id", "string(id) AS document")
    found = search.deliver(docs, "points", post).collect()
    assert {(row.offset, row.outcome, row.reason) for row in found} == {(i, "refused", "odd") if i % 2 else (i, "indexed", None) for i in range(2500)}
    assert len(found) == 2500
