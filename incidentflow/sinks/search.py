"""Delivery of documents to a search server by bulk requests, with an outcome for each document.

The server answers for every document of a request by itself. One that it refuses is reported with the reason
and not sent again; one that failed because the server was busy or out of reach is, alone. Documents carry an
id, so a request that a retried task repeats replaces its documents and adds none.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator
from time import sleep

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .document_index import bulk_action

REQUEST_DOCUMENTS = 1000
RETRIES = 5
BUSY = 429

#: Takes the body of a bulk request and returns the body of the server's answer; raises OSError if there is none.
Post = Callable[[str], str]


def server(address: str, timeout: float = 60) -> Post:
    """Posts to the bulk endpoint of the search server at an address such as ``http://search:9200``."""

    def post(body: str) -> str:
        request = urllib.request.Request(f"{address.rstrip('/')}/_bulk", body.encode(), {"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(request, timeout=timeout) as answer:
            return answer.read().decode()

    return post


def send(actions: list[str], documents: list[str], post: Post, retries: int = RETRIES) -> list[str | None]:
    """Send documents until each is indexed (None) or refused (the server's reason)."""
    reasons: list[str | None] = [None] * len(documents)
    left = list(range(len(documents)))
    for attempt in range(retries + 1):
        if attempt:
            sleep(min(2**attempt, 30) * 0.1)
        try:
            answers = json.loads(post("".join(f"{actions[i]}\n{documents[i]}\n" for i in left)))["items"]
        except OSError:
            continue
        again = []
        for i, answer in zip(left, answers, strict=True):
            result = answer["index"]
            if result["status"] == BUSY or result["status"] >= 500:
                again.append(i)
            elif result["status"] >= 300:
                reasons[i] = result["error"]["reason"]
        left = again
        if not left:
            return reasons
    raise ConnectionError(f"{len(left)} documents could not be delivered in {retries + 1} attempts")


def deliver(docs: DataFrame, index: str, post: Post, retries: int = RETRIES) -> DataFrame:
    """Send ``docs`` (partition, offset, doc_id, document) to an index; adds outcome (indexed or refused) and reason.

    Sending happens whenever the result is computed, so write it before reading it more than once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, REQUEST_DOCUMENTS):
                part = batch.slice(begin, REQUEST_DOCUMENTS)
                reasons = send(part["action"].to_pylist(), part["document"].to_pylist(), post, retries)
                outcomes = ["indexed" if reason is None else "refused" for reason in reasons]
                columns = [part["partition"], part["offset"], part["document"], pa.array(outcomes, pa.string()), pa.array(reasons, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["partition", "offset", "document", "outcome", "reason"])

    rows = docs.select("partition", "offset", "document", bulk_action(index, F.col("doc_id")).alias("action"))
    return rows.mapInArrow(run, DELIVERY_SCHEMA)


DELIVERY_SCHEMA = "partition int, offset long, document string, outcome string, reason string"
