"""Tables and logs that batch jobs leave behind."""

import json

from pitchframe.plans import history
from pitchframe.sources.tables import stored_table


def test_published_exports_keep_their_order_as_offsets(spark, odd):
    rows = history.csv_to_event_log(spark, odd).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(len(rows))) and rows
    days = [json.loads(r["msg_value"])["matchDate"] for r in rows]
    assert days == sorted(days)


def test_offsets_continue_in_a_log_that_exists(spark, tmp_path):
    messages = spark.createDataFrame([(0, "a", "{}"), (1, "b", "{}")], "seq long, msg_key string, msg_value string")
    for _ in range(2):
        history.publish_to_log(messages, str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log")).orderBy("log_offset").collect()
    assert [(r["log_offset"], r["msg_key"]) for r in log] == [(0, "a"), (1, "b"), (2, "a"), (3, "b")]


def test_an_empty_table_is_stored_with_its_columns(spark):
    empty = spark.createDataFrame([], "a long, b string")
    assert stored_table(empty, "test", "nothing").columns == ["a", "b"]
    assert stored_table(empty, "test", "nothing").count() == 0
