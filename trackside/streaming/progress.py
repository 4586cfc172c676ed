"""Log streaming query progress, since watermarks drop late rows silently."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQuery

_log = logging.getLogger(__name__)


class ProgressLog:
    """Logs each non-empty micro-batch of ``query`` once."""

    def __init__(self, query: StreamingQuery) -> None:
        self._query = query
        self._last_batch_no = 0

    def update(self) -> None:
        """Log the batches that have completed since the last call.

        Spark counts late rows after partial aggregation, so dropped visits may be undercounted.
        """
        for progress in self._query.recentProgress:
            if progress.batchId < self._last_batch_no or not progress.numInputRows:
                continue
            self._last_batch_no = progress.batchId + 1
            n_late = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            _log.log(
                logging.WARNING if n_late else logging.INFO,
                "%s: batch %d read %d rows in %.1f s and dropped %d as late",
                progress.name,
                self._last_batch_no,
                progress.numInputRows,
                progress.batchDuration / 1000,
                n_late,
            )
