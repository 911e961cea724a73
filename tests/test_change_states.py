from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    executed_plan,
    make_response,
    collect_rows,
    utc,
)
from trackpulse.plans import changes
from trackpulse.sources.schemas import RESPONSES_SCHEMA
from trackpulse.sources.search_cache import SEARCH_CACHE

LAST_ROWS = [(None, 49), *[(key, key) for key in range(50, 100)]]


def candidates(spark):
    key = F.when(F.col("id") >= 50, F.col("id"))
    since_day = (F.col("id") % 2).cast("int")
    return (
        spark.range(100)
        .select(key, "id", since_day, F.lit(changes.FOREVER))
        .toDF("key", "origin", "since", "until")
    )


def test_state_history_uses_single_shuffle(spark):
    states = changes.build_state_history(candidates(spark), last_wins=True)
    assert executed_plan(states).count("Exchange") == 1
    assert_same_rows(changes.current_rows(states), LAST_ROWS)


def test_keeps_latest_row_for_skewed_null_key(spark, salting):
    assert_same_rows(
        changes.current_rows(
            changes.build_state_history(candidates(spark), last_wins=True)
        ),
        LAST_ROWS,
    )


def test_parse_responses_adds_landing_day_without_shuffle(spark):
    response = make_response(
        7,
        1,
        "search",
        "pop",
        {"items": [{"id": {"videoId": "v"}}]},
        landed_at=utc("1970-01-03 00:30"),
    )
    parsed = changes.parse_responses(
        spark.createDataFrame([response], RESPONSES_SCHEMA), SEARCH_CACHE
    )
    assert "Exchange" not in executed_plan(parsed)
    assert collect_rows(parsed, "run_id", "video_id", "since") == [(7, "v", 2)]
