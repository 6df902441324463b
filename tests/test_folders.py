"""From zip archives to stored trips: expanding, reading split files, recording."""

import zipfile

import pytest
from pyspark.sql import functions as F

from fixtures import HOLIDAYS, files_to_landing
from spokewise.operators.conform import TripBase
from spokewise.plans.enrich import enrich_base

# Made-up files with names and texts that are easy to get wrong.
FILES = {
    "alder/a 1/Q2 é+1%41.csv": "h,x\r\n1,é \r\n\r\n\"a\rb\",2\r\n",
    "alder/a 1/2021/long.csv": "".join(f"{i},{'x' * (i % 37)}\n" for i in range(3000)),
    "birch/[b]/no end.csv": "h\n \n\nlast",
    "birch/[b]/empty.csv": "",
    "birch/[b]/readme.txt": "no table\n",
}


@pytest.fixture()
def landed(tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "landed" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return f"file:{tmp_path}/landed"


def plain_lines(text):
    lines = text.split("\n")
    lines = lines[:-1] if lines[-1] == "" else lines
    return [x.removesuffix("\r") for x in lines] if lines and lines[0].endswith("\r") else lines


def zip_of(path, members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return str(path)


def test_own_aliases_win_over_the_standard_map(spark):
    # Made-up header: 'started_at' would mean the start, but the caller knows better.
    trips = "started_at,real_start,ended_at\n2000-01-01 00:00:00,2021-07-01 06:00:00,2021-07-01 06:45:00"
    landing = files_to_landing(spark, {"/landing/alder/a1/OD_2021.csv": trips}, HOLIDAYS)
    base = TripBase(landing, aliases={"start_date": ("real_start",), "clock": ("started_at",)})
    assert base.conformed(["clock"]).select(F.year("start_date"), "clock").first() == (2021, "2000-01-01 00:00:00")
