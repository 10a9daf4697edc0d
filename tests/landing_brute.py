"""A plain-Python restatement of landed-file handling, used only to check the Spark jobs.

It reads the landing table with pyarrow on the test machine and applies the documented
rules record by record; it is deliberately simple and slow.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import sys
import zipfile

import pyarrow.parquet as pq

from crease import rules
from crease.schemas import DELIVERY_COLUMNS, MATCH_COLUMNS

csv.field_size_limit(sys.maxsize)

BALL_INTS = {"id", "innings", "overs", "ball_number", "batsman_run", "extras_run", "total_run",
             "non_boundary", "is_wicket_delivery"}


def load(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(row):
    body, name = row["body"], row["file_name"]
    if name.lower().endswith(".zip"):
        try:
            names = zipfile.ZipFile(io.BytesIO(body)).namelist()
        except zipfile.BadZipFile:
            names = []
        if len(names) != 1:
            return None
        body = zipfile.ZipFile(io.BytesIO(body)).read(names[0])
    text = body.decode("utf-8-sig", errors="replace")
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r] or [[]]


def nullify(cell):
    return None if cell == "" or cell in rules.MISSING_TOKENS else cell


def _int_ok(x):
    try:
        int(x.strip())
        return True
    except ValueError:
        return False


def _float_ok(x):
    try:
        float(x.strip())
        return True
    except ValueError:
        return False


def _day_ok(x):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x):
        return False
    try:
        dt.date.fromisoformat(x)
        return True
    except ValueError:
        return False


def season_part(label):
    return str(rules.SEASON_OVERRIDES[label]) if label in rules.SEASON_OVERRIDES else label.split("/")[0]


def value_bad(kind, rec):
    cells = [nullify(c) for c in rec]
    if kind == "match":
        row = dict(zip(MATCH_COLUMNS, cells))
        checks = [("id", _int_ok), ("date", _day_ok), ("season", lambda v: _int_ok(season_part(v))),
                  ("margin", _float_ok)]
        return any(row[c] is not None and not ok(row[c]) for c, ok in checks)
    row = dict(zip(DELIVERY_COLUMNS, cells))
    return any(row[c] is not None and not _int_ok(row[c]) for c in BALL_INTS)


def validation(data_dir):
    out = {}
    for row in load(data_dir, "landing_files"):
        recs = records(row)
        if recs is None:
            out[row["file_id"]] = (row["kind"], None, "archive_members")
            continue
        header, data = recs[0], recs[1:]
        width = {"match": 20, "ball": 17}.get(row["kind"])
        reason = None
        if width is not None and any(len(r) != width for r in recs):
            reason = "wrong_width"
        elif width is not None and any(value_bad(row["kind"], r) for r in data):
            reason = "malformed_value"
        out[row["file_id"]] = (row["kind"], len(data), reason)
    return out


def typed_match(rec):
    row = dict(zip(MATCH_COLUMNS, [nullify(c) for c in rec]))
    row["id"] = int(row["id"]) if row["id"] is not None else None
    row["margin"] = float(row["margin"]) if row["margin"] is not None else None
    return row


def typed_ball(rec):
    row = dict(zip(DELIVERY_COLUMNS, [nullify(c) for c in rec]))
    for c in BALL_INTS:
        row[c] = int(row[c]) if row[c] is not None else None
    return row


def clean_match(row, aliases):
    """The cleansed match of a raw row, or None when cleansing drops it."""
    canon = {a["raw_name"]: a["canonical"] for a in aliases}
    known = set(canon.values())
    out = dict(row)
    label = row["season"]
    out["season"] = None if label is None else int(season_part(label))
    out["date"] = None if row["date"] is None else dt.datetime.fromisoformat(row["date"])
    wb = row["won_by"]
    codes = rules.RESULT_CODES
    out["won_by"] = codes.get(wb.lower(), wb) if wb is not None else None
    out["margin"] = -1 if row["margin"] is None else int(row["margin"])
    for c in ("team1_players", "team2_players"):
        out[c] = None if row[c] is None else row[c].split(",")
    for c in MATCH_COLUMNS:
        if isinstance(out[c], str):
            out[c] = canon.get(out[c], out[c])
    if all(out[c] in known for c in rules.TEAM_FIELDS):
        return out
    return None


def ingest_outcome(data_dir):
    files = load(data_dir, "landing_files")
    aliases = load(data_dir, "team_aliases")
    verdicts = validation(data_dir)
    latest = {}
    for f in files:
        key = (f["arrived_at"], f["file_id"])
        latest[f["file_name"]] = max(latest.get(f["file_name"], key), key)
    out = {}
    for f in files:
        kind, count, reason = verdicts[f["file_id"]]
        if reason:
            out[f["file_id"]] = (kind, "rejected", None, None)
            continue
        status = "superseded" if (f["arrived_at"], f["file_id"]) < latest[f["file_name"]] else "stored"
        data = records(f)[1:]
        if kind == "match":
            after = sum(clean_match(typed_match(r), aliases) is not None for r in data)
        elif kind == "ball":
            after = sum(all(typed_ball(r)[c] is not None for c in rules.REQUIRED_DELIVERY_FIELDS) for r in data)
        else:
            after = count
        out[f["file_id"]] = (kind, status, count, after)
    return out


def current_matches(data_dir):
    """Latest cleansed record per id over valid match files."""
    files = load(data_dir, "landing_files")
    aliases = load(data_dir, "team_aliases")
    verdicts = validation(data_dir)
    best = {}
    for f in files:
        if f["kind"] != "match" or verdicts[f["file_id"]][2] is not None:
            continue
        for line, rec in enumerate(records(f)[1:], start=1):
            row = clean_match(typed_match(rec), aliases)
            if row is None or row["id"] is None:
                continue
            version = (f["arrived_at"], f["file_id"], line)
            if row["id"] not in best or best[row["id"]][0] < version:
                best[row["id"]] = (version, row)
    return {i: row for i, (_, row) in best.items()}


def touched_seasons(data_dir):
    files = load(data_dir, "landing_files")
    aliases = load(data_dir, "team_aliases")
    verdicts = validation(data_dir)
    cutoff = max(f["arrived_at"] for f in files) - dt.timedelta(days=7)
    kept = {}
    seasons_of = {}
    for f in files:
        if f["kind"] == "match" and verdicts[f["file_id"]][2] is None:
            rows = [clean_match(typed_match(r), aliases) for r in records(f)[1:]]
            kept[f["file_id"]] = {r["season"] for r in rows if r is not None}
            for r in rows:
                if r is not None:
                    seasons_of.setdefault(r["id"], set()).add(r["season"])
    touched = {}
    for f in files:
        if f["arrived_at"] <= cutoff or verdicts[f["file_id"]][2] is not None:
            continue
        if f["kind"] == "match":
            seasons = kept[f["file_id"]]
        elif f["kind"] == "ball":
            ids = {typed_ball(r)["id"] for r in records(f)[1:]}
            seasons = set().union(*[seasons_of.get(i, set()) for i in ids]) if ids else set()
        else:
            continue
        for s in seasons:
            if s is not None:
                touched.setdefault(s, set()).add(f["file_id"])
    return {s: len(v) for s, v in touched.items()}
