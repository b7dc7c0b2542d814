"""Outcomes of served predictions, drift, aliases and model versions, on rows made up for the tests."""

import datetime as dt
import math
import random

from pitchframe.models.boosting import BoostedModel, BoostSpec
from pitchframe.models.registry import listed_versions, put_in_production, stored_or_train, train_and_store

EVENTS = ("log_partition int, log_offset long, log_time timestamp, event_id string, match_date date, home_team string, away_team string, "
          "home_goals int, away_goals int, result string, event_timestamp timestamp")


def event(offset, day, home, away, result):
    at = dt.datetime(2025, 7, day)
    return 0, offset, at + dt.timedelta(hours=offset), f"e{offset}", at.date(), home, away, 1, 0, result, at


def test_earlier_versions_go_back_into_production(spark, tmp_path):
    rows = spark.createDataFrame([(float(i), "HDA"[i * 7 % 3]) for i in range(60)], "a double, y string")
    path = str(tmp_path)

    def train(rounds):
        return train_and_store(spark, path, lambda: BoostedModel.fit(rows, ["a"], "y", ["H", "D", "A"], BoostSpec(2, 0.3, rounds)))

    train(1)
    train(2)
    first, second = listed_versions(spark, path)
    assert stored_or_train(spark, path, None).spec.rounds == 2
    put_in_production(spark, path, first)
    assert stored_or_train(spark, path, None).spec.rounds == 1 and listed_versions(spark, path) == [first, second, first]
