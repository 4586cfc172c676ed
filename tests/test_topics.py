"""Tests for topics. The Kafka connector is mocked, so no broker is required."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    T0_S,
    make_stop_response,
    query_duckdb,
    assert_same_rows,
    at,
    make_response_body,
    make_monitored_stops,
    make_payload,
    collect_sorted_rows,
    make_visit,
    write_tables,
)
from trackside.plans import sql
from trackside.plans.ingest import publish_poll_rounds
from trackside.plans.streams import responses_to_published_tables
from trackside.rail.dashboards import station_means
from trackside.rail.polling import filter_finished_polls
from trackside.sources.checkpoints import SourcePosition
from trackside.sources.inputs import Inputs
from trackside.sources.topics import KafkaTopic, decode_records

# Dummy broker and topic.
KAFKA_TOPIC = KafkaTopic("broker.invalid:9092", "stops", batch_messages=500)
SERVERS = {"kafka.bootstrap.servers": "broker.invalid:9092"}
SOURCE_OPTIONS = {**SERVERS, "subscribe": "stops", "includeHeaders": "true"}


def test_kafka_stream_starts_at_earliest_offset_and_limits_batch_size():
    mock_spark = MagicMock()
    KAFKA_TOPIC.stream(mock_spark)
    mock_spark.readStream.format.assert_called_once_with("kafka")
    mock_spark.readStream.format().options.assert_called_once_with(
        **SOURCE_OPTIONS, startingOffsets="earliest", maxOffsetsPerTrigger=500
    )


def test_kafka_read_starts_after_last_committed_batch(spark, tmp_path):
    # Fake checkpoint in which the second batch has started but is not committed.
    offsets = {"offsets/0": '{"stops":{"0":7}}', "offsets/1": '{"stops":{"0":9}}'}
    for name, content in (offsets | {"commits/0": "{}"}).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"v1\n{{}}\n{content}")
    mock_spark = MagicMock()
    KAFKA_TOPIC.unread(mock_spark, SourcePosition(spark, str(tmp_path)))
    mock_spark.read.format("kafka").options.assert_called_once_with(
        **SOURCE_OPTIONS, startingOffsets='{"stops":{"0":7}}'
    )


def test_kafka_record_preserves_poll_timestamp(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: writes.append((writer._df, options)),
    )
    schema = "round_id long, feed string, ingest_ts timestamp, payload string"
    KAFKA_TOPIC.publish(
        spark.createDataFrame([(4, "l1", at(0.000001), '{"é":1}')], schema)
    )
    ((records_df, options),) = writes
    assert options == {"format": "kafka", "topic": "stops", **SERVERS}
    assert records_df.schema.simpleString() == (
        "struct<key:binary,value:binary,headers:array<struct<key:string,value:binary>>>"
    )
    kafka_df = records_df.selectExpr(
        "*", "0 AS partition", "5L AS offset", "now() AS timestamp"
    )
    decoded_df = decode_records(kafka_df).drop("arrived_at")
    assert collect_sorted_rows(decoded_df) == [(5, "l1", at(0.000001), '{"é":1}')]


def test_poll_is_published_once_when_response_log_grows(spark, tmp_path, output_dir):
    log = [make_stop_response(1, "s1")]
    stops = make_monitored_stops("l1", "s1", "s2")
    extended_log = [
        *log,
        make_stop_response(1, "s2", fetched=5),
        make_stop_response(2, "s1", fetched=30),
        make_stop_response(1, "", feed="x"),
    ]
    for i, responses in enumerate([log, extended_log, extended_log]):
        data_dir = write_tables(
            tmp_path / f"{i}", stop_responses=responses, monitored_stops=stops
        )
        published_df = publish_poll_rounds(spark, data_dir, output_dir)
    assert collect_sorted_rows(published_df, "round_id", "feed", "ingest_ts") == [
        (1, "l1", at(0)),
        (1, "x", at(0)),
        (2, "l1", at(30)),
    ]


def test_latest_poll_per_feed_is_excluded_when_newer_than_cutoff(spark, tmp_path):
    log = [
        make_stop_response(1, "s1", fetched=101),
        make_stop_response(2, "s1", fetched=90),
        make_stop_response(2, "s2", fetched=102),
    ]
    log.append(make_stop_response(3, "s1", fetched=100, feed="l2"))
    data_dir = write_tables(tmp_path, stop_responses=log)
    finished_df = filter_finished_polls(
        Inputs(spark, data_dir).read("stop_responses"), at(100)
    )
    assert collect_sorted_rows(finished_df, "round_id") == [(1,), (3,)]


@pytest.mark.parametrize(
    ("template", "delay_s", "arrival_s"),
    [
        (make_payload(make_visit(delay=0, expected_arrival=0)), 5, T0_S),
        (make_payload(make_visit(expected_departure=0)), None, None),
        (make_payload(make_visit(delay=0))[:-1], ..., ...),
    ],
    ids=["whole", "with gaps", "cut off"],
)
def test_both_text_tables_populate_only_template_fields(
    spark, tmp_path, output_dir, template, delay_s, arrival_s
):
    stop_name = 'Gare, "Nord"\n2'
    visit = make_visit(
        None, delay=5, expected_arrival=0, stop_name=stop_name, destination=""
    )
    data_dir = write_tables(
        tmp_path / "data",
        stop_responses=[
            make_stop_response(1, "s1", make_response_body(visit)),
            make_stop_response(1, "unlisted", fetched=3600),
        ],
        monitored_stops=make_monitored_stops("l1", "s1"),
        schema_templates=[{"template_name": "standard", "document": template}],
    )
    expected = [
        ("passages", None, None, None, stop_name, "", None, T0_S + 1005, arrival_s),
        ("wait", "2020-03-22 17:00:00", None, "s1", stop_name, "", delay_s, None, None),
    ]
    for _ in range(2):
        published_df = responses_to_published_tables(spark, data_dir, output_dir)
        assert collect_sorted_rows(published_df) == ([] if delay_s is ... else expected)
    assert spark.read.parquet(f"{output_dir}/records").count() == 1


def test_station_means_from_published_records_match_sql_reference(spark, medium_dir):
    waits_df = responses_to_published_tables(spark, medium_dir).where(
        "output_table = 'wait'"
    )
    expected = query_duckdb(medium_dir, sql.query("responses_to_station_report"))
    assert_same_rows(station_means(waits_df), expected)
