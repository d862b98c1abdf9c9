import pytest
from airtide.operators import layers
from tests.builders import (
    load,
    make_readings_df,
    stations,
    collect_sorted_tuples,
    make_weather_df,
)


def test_staging_does_not_fall_back_to_older_load_when_latest_is_invalid(spark):
    loads_df = make_readings_df(
        spark,
        *(load(station_id, 0, 1.0, loaded=1) for station_id in "abcd"),
        load("a", 0, 2.0, loaded=2, validity="N"),
        load("b", 0, 2.0, loaded=2, validity=None),
        load("c", 0, None, loaded=2),
    )
    staged_df = layers.stage_loads(loads_df)
    assert collect_sorted_tuples(staged_df, "station_id", "no2_ug_m3") == [
        ("c", None),
        ("d", 1),
    ]
    assert collect_sorted_tuples(staged_df) == collect_sorted_tuples(
        layers.stage_readings(layers.current_readings(loads_df))
    )
