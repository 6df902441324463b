"""Plain-Python re-statements of the trip rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pandas as pd

ALIASES = {
    "started_at": "start_date", "trip_start_time": "start_date", "starttime": "start_date",
    "ended_at": "end_date", "trip_stop_time": "end_date", "stoptime": "end_date",
    "start_station_id": "start_station_code", "start_station_number": "start_station_code",
    "from_station_id": "start_station_code", "emplacement_pk_start": "start_station_code",
    "end_station_id": "end_station_code", "end_station_number": "end_station_code",
    "to_station_id": "end_station_code", "emplacement_pk_end": "end_station_code",
    "start_station_name": "name", "start_station": "name", "from_station_name": "name",
    "end_station_name": "end_name", "end_station": "end_name", "to_station_name": "end_name",
    "pk": "code",
}
TOKENS = {"", "NULL", "NA", "N/A"}
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(?:Z|[+-]\d{2}:\d{2})?$")
US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$")


def parse_ts(s):
    if s is None:
        return None
    m = ISO.match(s)
    try:
        if m:
            y, mo, d, h, mi, sec, frac = m.groups()
            micro = int((frac or "0")[:6].ljust(6, "0"))
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0), micro)
        m = US.match(s)
        if m:
            mo, d, y, h, mi, sec = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec or 0))
    except ValueError:
        return None
    return None


def split(line):
    return next(csv.reader([line]))


def norm(name):
    return name.lower().replace(" ", "_").replace("-", "_").replace(".", "_")


def clean_code(c):
    if c is None:
        return None
    m = re.match(r"^(-?\d+)\.0+$", c)
    return m.group(1) if m else c


def tok(v):
    return None if v is None or v in TOKENS else v


def parts(path):
    rest = path[len("/landing/"):].split("/", 2)
    return rest[0], rest[1], rest[2]


def role(path, profile):
    if "__MACOSX/" in path or not path.endswith(".csv"):
        return None
    base = path.rsplit("/", 1)[-1].lower()
    st, tr = profile["station_name_contains"], profile["trip_name_contains"]
    if st and st.lower() in base:
        return "stations"
    if tr:
        return "trips" if tr.lower() in base else None
    return "trips"


def load(data_dir):
    lines = pd.read_parquet(f"{data_dir}/file_lines.parquet")
    landed = pd.read_parquet(f"{data_dir}/landed_files.parquet")
    profiles = pd.read_parquet(f"{data_dir}/system_profiles.parquet").set_index("system").to_dict("index")
    return lines, landed, profiles


def conform(data_dir):
    """Rows (system, archive_id, path, line_no, start, end, scode, ecode, name, end_name, text, nf, nh)."""
    lines, landed, profiles = load(data_dir)
    roles = {}
    for p in landed["path"]:
        s, a, _ = parts(p)
        roles[p] = (s, a, role(p, profiles[s]))
    heads = {}
    for p, t in zip(lines.loc[lines.line_no == 0, "path"], lines.loc[lines.line_no == 0, "text"]):
        if roles.get(p, (None, None, None))[2] == "trips":
            names = [ALIASES.get(norm(n), norm(n)) for n in split(t.lstrip("\ufeff"))]
            heads[p] = names
    rejected = {roles[p][:2] for p, n in heads.items() if "start_date" not in n or "end_date" not in n}
    out = []
    data = lines[(lines.line_no > 0) & lines.path.isin(list(heads))]
    for p, ln, t in zip(data.path, data.line_no, data.text):
        s, a, _ = roles[p]
        if (s, a) in rejected:
            continue
        names = heads[p]
        f = split(t)

        def get(n):
            return f[names.index(n)] if n in names and names.index(n) < len(f) else None

        out.append((s, a, p, int(ln), parse_ts(tok(get("start_date"))), parse_ts(tok(get("end_date"))),
                    clean_code(tok(get("start_station_code"))), clean_code(tok(get("end_station_code"))),
                    tok(get("name")), tok(get("end_name")), t, len(f), len(names),
                    {n: tok(get(n)) for n in names}))
    return out


def clean(data_dir):
    """Usable trips with the first copy of repeated lines, plus duration in whole seconds."""
    rows = [r for r in conform(data_dir) if r[11] == r[12] and r[4] and r[5] and r[5] >= r[4]]
    first = {}
    for r in rows:
        k = (r[2], r[10])
        if k not in first or r[3] < first[k][3]:
            first[k] = r
    out = []
    for r in first.values():
        secs = (r[5] - r[4])
        whole = secs.days * 86400 + secs.seconds
        out.append(r[:10] + (whole,))
    return out


def holiday_names(data_dir):
    h = pd.read_parquet(f"{data_dir}/holiday_dates.parquet")
    merged = {}
    for region, d, n in zip(h.region, h.holiday_date, h.holiday_name):
        merged.setdefault((region, pd.Timestamp(d).date()), set()).add(n.strip(" "))
    return {k: ", ".join(sorted(v)) for k, v in merged.items()}


def nearest(region, day, names, reach=365):
    nxt = prv = (reach, None)
    for d in range(reach + 1):
        k = (region, day + dt.timedelta(days=d))
        if k in names:
            nxt = (d, names[k])
            break
    for d in range(reach + 1):
        k = (region, day - dt.timedelta(days=d))
        if k in names:
            prv = (d, names[k])
            break
    return nxt + prv


def token_profile(data_dir):
    """(system, column, token, n, n_fields) over trip files whose header has both times."""
    import collections

    lines, landed, profiles = load(data_dir)
    roles = {p: role(p, profiles[parts(p)[0]]) for p in landed["path"]}
    first = lines[lines.line_no == 0]
    heads = {p: t.lstrip("﻿") for p, t in zip(first.path, first.text) if roles.get(p) == "trips"}
    counts, fields = collections.Counter(), collections.Counter()
    data = lines[lines.line_no > 0]
    by_path = {p: list(g.text) for p, g in data.groupby("path")}
    for p, h in heads.items():
        names = [ALIASES.get(norm(n), norm(n)) for n in split(h)]
        if "start_date" not in names or "end_date" not in names:
            continue
        s = parts(p)[0]
        for t in by_path.get(p, []):
            f = split(t)
            for i, n in enumerate(names):
                v = f[i] if i < len(f) else None
                fields[(s, n)] += 1
                if v in TOKENS:
                    counts[(s, n, v)] += 1
    return sorted(k + (v, fields[k[:2]]) for k, v in counts.items())


def stations(data_dir):
    """Conformed station rows (system, archive_id, code, name, latitude, longitude), duplicates kept."""
    import io

    lines, landed, profiles = load(data_dir)
    out = []
    for p in landed["path"]:
        s, a, _ = parts(p)
        if role(p, profiles[s]) != "stations":
            continue
        rows = lines[lines.path == p].sort_values("line_no")
        text = "\n".join(rows.text)
        reader = csv.reader(io.StringIO(text.lstrip("﻿")))
        header = [ALIASES.get(norm(n), norm(n)) for n in next(reader)]
        for rec in reader:
            def get(n):
                return rec[header.index(n)] if n in header and header.index(n) < len(rec) else None

            def num(v):
                try:
                    return float(v) if tok(v) is not None else None
                except ValueError:
                    return None

            out.append((s, a, clean_code(tok(get("code"))), tok(get("name")), num(get("latitude")), num(get("longitude"))))
    return out
