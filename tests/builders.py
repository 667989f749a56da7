"""Small made-up tables with the stored layouts, for fixture tests."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2024, 3, 2, 15, 0, 0, tzinfo=dt.timezone.utc)

LAPS_SCHEMA = ("driver_number int, session_key bigint, meeting_key bigint, i1_speed int, "
               "i2_speed int, st_speed int, date_start string, lap_duration double, "
               "is_pit_out_lap string, duration_sector_1 double, duration_sector_2 double, "
               "duration_sector_3 double, segments_sector_1 string, segments_sector_2 string, "
               "segments_sector_3 string, lap_number int")
SESSIONS_SCHEMA = ("session_key bigint, location string, country_key int, country_code string, "
                   "country_name string, circuit_key int, circuit_short_name string, "
                   "session_type string, session_name string, date_start string, "
                   "date_end string, gmt_offset string, meeting_key bigint, year int")
STINTS_SCHEMA = ("driver_number int, session_key bigint, meeting_key bigint, stint_number int, "
                 "lap_start int, lap_end int, compound string, tyre_age_at_start int")
PIT_SCHEMA = ("driver_number int, session_key bigint, meeting_key bigint, date timestamp, "
              "pit_duration double, lap_number int")
POSITIONS_SCHEMA = ("driver_number int, session_key bigint, meeting_key bigint, date timestamp, "
                    "position int")
CAR_SCHEMA = ("driver_number int, session_key bigint, meeting_key bigint, rpm int, speed int, "
              "n_gear int, throttle int, brake int, drs int, date timestamp")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def iso(seconds: float | None) -> str | None:
    return None if seconds is None else at(seconds).isoformat()


def lap(driver, number, start, duration, session=1, sectors=None):
    s1, s2, s3 = sectors or (None, None, None)
    return (driver, session, 100, 280, 290, 300, iso(start), duration, "false", s1, s2, s3,
            None, None, None, number)


def session(key=1, session_type="Race", name="Race", start=0.0, end=7200.0, circuit=10,
            year=2024, offset="01:00:00"):
    return (key, "Testville", 1, "TST", "Testland", circuit, "Testville", session_type, name,
            iso(start), iso(end), offset, 100, year)


def stint(driver, number, first, last, compound, session=1, age=0):
    return (driver, session, 100, number, first, last, compound, age)


def pit(driver, seconds, duration, lap_number, session=1):
    return (driver, session, 100, at(seconds), duration, lap_number)


def position(driver, seconds, pos, session=1):
    return (driver, session, 100, at(seconds), pos)


def sample(driver, seconds, speed, session=1, brake=0, throttle=100):
    return (driver, session, 100, 11000, speed, 7, throttle, brake, 0, at(seconds))


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
