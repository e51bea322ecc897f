from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from halfstar.functions.numeric import snap_to_zero
from halfstar.functions.periods import (
    epoch_seconds,
    half_day_start,
    nearest_period,
    with_periods,
)
from halfstar.functions.text import genre_names, release_year
from halfstar.session import temporary_settings
from tests.support import create_df

# Epoch seconds on either side of period midpoints, mapped to the nearest day, week, month and year.
BOUNDARIES = {
    1231329599: "2009-01-07 2009-01-04 2009-01-01 2009-01-01",
    1231329600: "2009-01-08 2009-01-11 2009-01-01 2009-01-01",
    1232107199: "2009-01-16 2009-01-18 2009-01-01 2009-01-01",
    1232107200: "2009-01-17 2009-01-18 2009-02-01 2009-01-01",
    1234655999: "2009-02-15 2009-02-15 2009-02-01 2009-01-01",
    1234656000: "2009-02-15 2009-02-15 2009-03-01 2009-01-01",
    1203076799: "2008-02-15 2008-02-17 2008-02-01 2008-01-01",
    1214956799: "2008-07-02 2008-06-29 2008-07-01 2008-01-01",
    1214956800: "2008-07-02 2008-06-29 2008-07-01 2009-01-01",
    1246535999: "2009-07-02 2009-07-05 2009-07-01 2009-01-01",
    1246536000: "2009-07-03 2009-07-05 2009-07-01 2010-01-01",
    -43201: "1969-12-31 1969-12-28 1970-01-01 1970-01-01",
    None: "None None None None",
}


def periods_as_text(timestamps_df) -> list[str]:
    return [
        " ".join(map(str, row[1:])) for row in with_periods(timestamps_df).collect()
    ]


def apply(spark, column_func, values, kind="STRING") -> list:
    df = create_df(spark, [(value,) for value in values], f"value {kind}")
    return [row[0] for row in df.select(column_func(col("value"))).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_timestamps_round_to_nearest_period_in_any_time_zone(spark, zone):
    with temporary_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = create_df(
            spark, [(ts_epoch,) for ts_epoch in BOUNDARIES], "ts_epoch BIGINT"
        )
        assert periods_as_text(timestamps_df) == list(BOUNDARIES.values())


def test_half_day_truncation_preserves_periods(spark):
    timestamps_df = create_df(
        spark, [(ts_epoch,) for ts_epoch in BOUNDARIES], "ts_epoch BIGINT"
    )
    truncated_df = timestamps_df.withColumn("ts_epoch", half_day_start(col("ts_epoch")))
    assert periods_as_text(truncated_df) == list(BOUNDARIES.values())


def test_nearest_period_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="fortnight"):
        nearest_period(lit(0), "fortnight")


def test_timestamp_ntz_is_read_as_utc_in_dst_gap(spark):
    dst_gap_ts = datetime(2020, 3, 8, 2, 30, 0, 250_000)
    assert apply(spark, epoch_seconds, [dst_gap_ts], "TIMESTAMP_NTZ") == [
        Decimal("1583634600.25")
    ]


def test_genres_are_normalised_and_deduplicated(spark):
    genres = ["drama| Comedy |DRAMA", "|", None]
    assert apply(spark, genre_names, genres) == [["comedy", "drama"], [], []]


def test_release_year_is_parsed_from_title_suffix(spark):
    titles = [
        "Old (1830) Anew (1985)",
        "Padded (2001) ",
        "(1999) First",
        "Short (99)",
        None,
    ]
    assert apply(spark, release_year, titles) == [1985, 2001, None, None, None]


def test_only_floating_point_noise_is_snapped_to_zero(spark):
    df = create_df(spark, [(-1e-12,), (1e-8,), (None,)], "value DOUBLE")
    snapped = snap_to_zero(df, "value").collect()
    assert [repr(row.value) for row in snapped] == ["0.0", "1e-08", "None"]
