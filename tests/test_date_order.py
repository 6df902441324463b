"""Slash dates with the day or the month first, told apart file by file."""

import datetime as dt

from fixtures import HOLIDAYS, files_to_landing
from spokewise.operators.conform import TripBase


def test_each_file_is_read_in_its_own_order(spark):
    # Made-up trips: a file's order shows in any of its start and end texts.
    head = "start_date,end_date\n"
    files = {
        "day": head + "3/4/2021 10:00,3/4/2021 10:30\n5/6/2021 10:00,25/6/2021 9:00:05\n99/1/2021 1:00,2021-02-03 04:05",
        "month": head + "3/4/2021 10:00,4/30/2021 10:30\nNA,junk",
        "either": head + "3/4/2021 10:00,5/5/2021 10:30",
        "mixed": head + "13/4/2021 10:00,4/13/2021 10:30",
    }
    landing = files_to_landing(spark, {f"/landing/alder/a/OD_{k}.csv": v for k, v in files.items()}, HOLIDAYS)
    rows = TripBase(landing, infer_date_order=True).records().collect()
    got = {(r.path.split("_")[1][:-4], r.line_no): (r.date_order, r.start_date, r.end_date) for r in rows}
    at = dt.datetime
    assert got == {
        ("day", 1): ("day_first", at(2021, 4, 3, 10), at(2021, 4, 3, 10, 30)),
        ("day", 2): ("day_first", at(2021, 6, 5, 10), at(2021, 6, 25, 9, 0, 5)),
        ("day", 3): ("day_first", None, at(2021, 2, 3, 4, 5)),
        ("month", 1): ("month_first", at(2021, 3, 4, 10), at(2021, 4, 30, 10, 30)),
        ("month", 2): ("month_first", None, None),
        ("either", 1): ("month_first", at(2021, 3, 4, 10), at(2021, 5, 5, 10, 30)),
        ("mixed", 1): ("mixed", None, at(2021, 4, 13, 10, 30)),
    }
