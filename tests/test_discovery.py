import datetime as dt
from spokewise import catalog

# Made-up index page and bucket listing for the test.
PAGE = (
    '<html><body><a class="btn resource-url-analytics" href="https://example.com/r-2021.zip">x</a>'
    '<a href="/about">y</a><a class="resource-url-analytics">no href</a>'
    '<a class="resource-url-analytics" href="https://example.com/a&amp;b-2014-2016.ZIP">z</a></body></html>'
)
LISTING = (
    '<ListBucketResult xmlns="http://s3.amazonaws.com/doc/2006-03-01/"><Contents><Key>202101-a.csv.zip</Key>'
    "</Contents><Contents><Key>index.html</Key></Contents><Contents><Key>a&amp;b.csv</Key></Contents></ListBucketResult>"
)
PROFILES = [
    ("p1", "R", "anchor_class", "https://example.com/i", "resource-url-analytics", None, None, None, None),
    ("p2", "R", "listing_keys", "https://example.com/b", None, "https://example.com/b", None, None, None),
]


def pages(spark):
    rows = [("https://example.com/i", "p1", dt.datetime(2024, 1, 1), PAGE), ("https://example.com/b?p=0", "p2", dt.datetime(2024, 1, 1), LISTING)]
    return spark.createDataFrame(rows, "page_url string, system string, fetched_at timestamp_ntz, body string")


def test_new_sources_keep_smallest_url_per_archive(spark, small):
    rows = catalog.new_sources_only(spark, small).collect()
    keys = [(r["system"], r["archive_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    ledger = {(r["system"], r["archive_id"]) for r in catalog.current_ledger(spark, small).collect()}
    assert not ledger & set(keys)
    dog = [r for r in rows if r["archive_id"] == "2023-dogwood-tripdata-98c466"]
    assert [r["url"] for r in dog] == ["https://dogwood-tripdata.s3.example/2023-dogwood-tripdata-98c466.csv.zip"]


def test_current_ledger_latest(spark, small):
    rows = {(r["system"], r["archive_id"]): r for r in catalog.current_ledger(spark, small).collect()}
    assert rows[("alder", "alder-rides-2020-9e3779")]["done_at"] == dt.datetime(2023, 12, 17, 4, 0)


def test_classify_roles(spark, small):
    roles = {r["path"]: r["role"] for r in catalog.classify_files(spark, small).collect()}
    assert all(v is None for p, v in roles.items() if "__MACOSX/" in p or not p.endswith(".csv"))
    assert roles["/landing/alder/alder-rides-2020-9e3779/2020/stations_2020_extra.csv"] == "stations"
    assert roles["/landing/alder/alder-rides-2020-9e3779/2020/OD_2020.csv"] == "trips"


def test_extract_links_on_landed_pages(spark, small):
    import html
    import re

    import pandas as pd

    pages = pd.read_parquet(f"{small}/index_pages.parquet")
    prof = pd.read_parquet(f"{small}/system_profiles.parquet").set_index("system")
    want = []
    for url, system, body in zip(pages.page_url, pages.system, pages.body):
        if prof.loc[system, "discovery"] != "anchor_class":
            continue
        wanted = prof.loc[system, "anchor_class"].split()
        pos = 0
        for tag in re.findall(r"<a\b[^>]*>", body):
            cls = re.search(r'class="([^"]*)"', tag)
            href = re.search(r'href="([^"]*)"', tag)
            if cls is None or href is None:
                continue
            tokens = cls.group(1).split()
            if (wanted[0] in tokens) if len(wanted) == 1 else tokens == wanted:
                want.append((url, system, pos, html.unescape(href.group(1))))
                pos += 1
    got = sorted(tuple(r) for r in catalog.extract_links(spark, small).collect())
    assert got == sorted(want) and got
