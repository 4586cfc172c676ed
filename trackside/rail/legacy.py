"""Migration from the legacy unquoted text tables: data loading and dashboard compatibility views."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.operators.keyed import null_safe_lookup
from trackside.rail.waits import BY_HOUR, WAIT_KEY
from trackside.sources.layout import Partition, TableSpec
from trackside.sources.tables import PublishedTable

_log = logging.getLogger(__name__)

REJECTED_LINES = TableSpec(
    "rejected_wait_lines",
    "line string, load_id string",
    partition=Partition("load_id", "string", "load_id"),
)

# Maps current column names to their names in the legacy wait and passage tables.
LEGACY_NAMES = {
    "window_start": "start",
    "window_end": "end",
    "journey_ref": "DatedVehicleJourneyRef",
    "stop_ref": "StopPoint",
    "stop_name": "StopPointName",
    "destination": "DestinationDisplay",
    "delay_s": "attente",
    "departure_s": "converted_expected",
    "arrival_s": "converted_expected_arrival",
}


def create_legacy_view(
    spark: SparkSession, table: PublishedTable, view_name: str
) -> None:
    """Create a view that exposes the table's live data under its ``LEGACY_NAMES``."""
    columns = [
        f"{c} AS `{LEGACY_NAMES[c]}`" for c in table.read().columns if c in LEGACY_NAMES
    ]
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(columns)} FROM {table.name}"
    )


def load_unquoted_lines(
    lines: DataFrame, table: PublishedTable, rejected_table: PublishedTable
) -> None:
    r"""Load wait rows from unquoted comma-delimited lines, with ``\N`` as the null marker.

    A comma inside a name shifts the following columns, with no way to tell which name contained
    it. Lines with the wrong field count are therefore written unchanged to ``rejected_table``,
    under a ``load_id`` derived from all input lines so that reloading is idempotent. Valid lines
    are upserted into ``table``. Unparseable delays become null, and their count is logged.
    """
    column_names = (*WAIT_KEY, "delay_s")
    field_exprs = [
        rf"nullif(get(fields, {index}), r'\N') AS {name}"
        for index, name in enumerate(column_names)
    ]
    parsed = lines.toDF("line").withColumn("fields", F.split("line", ","))
    parsed = parsed.selectExpr(
        "line", f"size(fields) = {len(column_names)} AS fits", *field_exprs
    )
    delay = F.col("delay_s").try_cast("bigint")
    load_id, n_undated, n_invalid_delays = parsed.select(
        F.expr("concat_ws('_', count(*), sum(CAST(xxhash64(line) AS DECIMAL(28))))"),
        F.count_if(F.col("fits") & F.col("window_start").isNull()),
        F.count_if(F.col("fits") & F.col("delay_s").isNotNull() & delay.isNull()),
    ).first()
    if n_undated and table.spec.partition == BY_HOUR:
        raise ValueError(
            f"{n_undated} lines have no hour, and need a table divided by day"
        )
    if n_invalid_delays:
        _log.warning(
            "load %s: %d unreadable delays became null", load_id, n_invalid_delays
        )
    rejected_table.replace_partitions(
        parsed.where("NOT fits").withColumn("load_id", F.lit(load_id))
    )
    valid_rows = parsed.where("fits").select(*WAIT_KEY, delay.alias("delay_s"))
    existing_rows = table.read(table.partitions_reached_by(valid_rows))
    unchanged_rows = null_safe_lookup(
        existing_rows, valid_rows.select(*WAIT_KEY).distinct(), WAIT_KEY, "left_anti"
    )
    table.replace_partitions(unchanged_rows.union(valid_rows))
