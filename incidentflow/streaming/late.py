"""Counting what running streams drop because it comes too late for its window."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.streaming import StreamingQueryListener


class DroppedRows(StreamingQueryListener):
    """Adds up the rows that each query's watermark has dropped, by the query's name (or id, if it has none).

        dropped = DroppedRows()
        spark.streams.addListener(dropped)

    Spark counts rows as they reach a window's state: late incidents of one batch, window and group are one row.
    """

    def __init__(self) -> None:
        self.rows: Counter[str] = Counter()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self.rows[progress.name or str(progress.id)] += sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
