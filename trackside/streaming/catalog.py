"""Registry of streaming jobs, keyed by the names that ``trackside follow`` accepts."""

from __future__ import annotations

from trackside.streaming import archive, journeys, passages, predictions, reports, waits

MESSAGE_JOBS = {
    "message_archive": archive.archive_messages,
    "wait_snapshots": waits.snapshots,
    "wait_counts": waits.counting_upserts,
    "wait_upserts": waits.upserts,
    "wait_revisions": waits.revisions,
    "closed_hours": waits.closed_hours,
    "station_means": reports.station_means,
    "passage_snapshots": passages.snapshots,
    "positions": passages.positions,
}
VISIT_JOBS = {
    "active_passages": passages.active,
    "distinct_predictions": predictions.distinct,
    "prediction_outcomes": predictions.outcomes,
    "line_delays": reports.sliding_line_delays,
    "tail_delays": reports.tail_delays,
    "delay_alerts": journeys.delay_alerts,
    "journey_sessions": journeys.sessions,
}
