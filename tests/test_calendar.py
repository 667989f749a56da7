"""The calendar CSV reader."""

from __future__ import annotations

import datetime as dt
import os

from gridwalk.sources.calendar import read_calendar_csv


def test_calendar_with_accents_offsets_and_a_bad_line(spark, scratch):
    # A made-up calendar for the test.
    text = (
        "session_key,session_name,date_start,date_end,gmt_offset,session_type,meeting_key,"
        "location,country_key,country_code,country_name,circuit_key,circuit_short_name,year\n"
        "101,Race,2031-08-17T06:45:00+00:00,2031-08-17T08:30:00+00:00,05:30:00,Race,71,"
        "Peña Óskar,8,POK,Oskária,402,Peña,2031\n"
        "102,Race,2031-11-02T21:10:00+00:00,2031-11-02T23:00:00+00:00,-07:00:00,Race,72,"
        "Åsgård Bay,9,ASG,Norlund,417,Åsgård,2031\n"
        "103,Race,not a date,,xx,Race,oops,Nowhere,1,NWH,Nowhere,1,Nowhere,2024\n"
    )
    folder = os.path.join(scratch, "calendar")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "races.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = {r.session_key: r for r in read_calendar_csv(spark, folder).collect()}
    assert rows[101].location == "Peña Óskar" and rows[102].location == "Åsgård Bay"
    assert rows[101].start_utc == dt.datetime(2031, 8, 17, 6, 45)
    assert rows[101].gmt_offset_seconds == 5.5 * 3600
    assert rows[102].gmt_offset_seconds == -7 * 3600
    bad = rows[103]
    assert bad.start_utc is None and bad.meeting_key is None and bad.gmt_offset_seconds is None
