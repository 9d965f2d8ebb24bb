"""CSV members of archive lines, against a character-level parser written here."""

import datetime as dt
import os
import random
import re
import shutil
import zipfile

import pandas as pd
import pytest

from helpers import assert_same_rows
from tripmart import schemas
from tripmart.plans import jobs
from tripmart.sources import archives, csv_lines, landing, tables

TS = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")
NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def _tokens(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _text(raw: str):
    if raw == "":
        return None
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        return raw[1:-1].replace('""', '"')
    return raw


def _when(s):
    if s is None or s == "":
        return None, False
    if not TS.fullmatch(s):
        return None, True
    try:
        return dt.datetime.fromisoformat(s), False
    except ValueError:
        return None, True


def _number(s):
    if s is None or s == "":
        return None, False
    return (float(s), False) if NUM.fullmatch(s) else (None, True)


def brute_parse(lines: pd.DataFrame) -> pd.DataFrame:
    """Typed rows and reasons for every data line of every CSV member."""
    out = []
    for (archive, member), part in lines.groupby(["archive", "member"]):
        last = member.split("/")[-1]
        if not member.lower().endswith(".csv") or last.startswith("._"):
            continue
        part = part.sort_values("line_no")
        text = {int(n): re.sub("\r$", "", s) for n, s in zip(part.line_no, part.line)}
        names = [_text(t) for t in _tokens(text[1])]
        for n, line in text.items():
            if n == 1 or line == "":
                continue
            raw = _tokens(line)
            vals = {name: (_text(raw[i]) if i < len(raw) else None) for i, name in enumerate(names)}
            row = {"archive": archive, "member": member, "line_no": n}
            bad_t = bad_n = False
            for name, _ in schemas.TRIP_FIELDS:
                v = vals.get(name)
                if name in ("started_at", "ended_at"):
                    v, b = _when(v)
                    bad_t |= b
                elif name in ("start_lat", "start_lng", "end_lat", "end_lng"):
                    v, b = _number(v)
                    bad_n |= b
                row[name] = v
            row["reason"] = (
                "field_count" if len(raw) != len(names) else "timestamp" if bad_t else "number" if bad_n else None
            )
            out.append(row)
    return pd.DataFrame(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(spark, data_dir, request):
    return tables.read_csv_lines(spark, f"{data_dir}/{request.param}")


@pytest.fixture(scope="module")
def expected(lines):
    return brute_parse(lines.toPandas())


def test_malformed_lines_match(lines, expected):
    got = csv_lines.malformed_lines(lines).toPandas()
    want = expected[expected.reason.notna()][["archive", "member", "line_no", "reason"]]
    assert len(want) > 0
    assert_same_rows(got, want.reset_index(drop=True))


def test_pinned_read_matches_for_a_clean_month(lines, expected):
    got = csv_lines.read_csv_pinned(lines, "202403").toPandas()
    want = expected[expected.archive == "202403-trips.zip"][schemas.TRIP_COLUMNS].reset_index(drop=True)
    assert_same_rows(got, want)
    assert got.start_station_id.str.endswith("0").any()


def test_months_without_csv_or_with_bad_lines_are_rejected(lines):
    with pytest.raises(csv_lines.MonthRejected, match="no_csv_member"):
        csv_lines.read_csv_pinned(lines, "202406")
    with pytest.raises(csv_lines.MonthRejected, match="malformed"):
        csv_lines.read_csv_pinned(lines, "202405")
    with pytest.raises(csv_lines.MonthRejected, match="no_csv_member"):
        csv_lines.read_zip_csv(lines, "202406")


def test_header_order_does_not_matter(lines, expected):
    got = csv_lines.read_csv_pinned(lines, "202402").toPandas()
    want = expected[expected.archive == "202402-trips.zip"][schemas.TRIP_COLUMNS].reset_index(drop=True)
    assert_same_rows(got, want)


def test_archive_audit(lines, expected):
    got = {r.month: tuple(r)[1:] for r in csv_lines.archive_audit(lines).collect()}
    for archive, part in expected.groupby("archive"):
        month = archive[:6]
        bad = part.reason.notna().any()
        kept = part[part.reason.isna()]
        in_month = kept.started_at.map(lambda t: t is not None and t.strftime("%Y%m") == month).sum()
        status = "malformed" if bad else "landed"
        assert got[month][1:3] == (len(part), status)
        if not bad:
            assert got[month][3:] == (in_month, len(part) - in_month)
    assert got["202406"] == (0, 0, "no_csv_member", None, None)


def test_land_month_from_csv_writes_only_good_months(spark, lines, workdir):
    ok = jobs.land_month_from_csv(lines, workdir, "202402").collect()[0]
    assert ok.status == "landed" and ok.rows_landed == landing.read_landing(spark, workdir, "202402").count()
    bad = jobs.land_month_from_csv(lines, workdir, "202405").collect()[0]
    assert bad.status == "malformed" and landing.read_partition(spark, workdir, "202405") is None


def test_zip_archives_round_trip(spark, data_dir, workdir):
    src = tables.read_csv_lines(spark, f"{data_dir}/sf0.001").toPandas()
    for archive, part in src.groupby("archive"):
        with zipfile.ZipFile(f"{workdir}/{archive}", "w", zipfile.ZIP_DEFLATED) as zf:
            for member, rows in part.groupby("member", sort=False):
                rows = rows.sort_values("line_no")
                zf.writestr(member, "".join(line + "\n" for line in rows.line).encode("utf-8"))
    got = archives.read_zip_archives(spark, workdir, batch_rows=50).toPandas()
    assert_same_rows(got, src)


def test_archives_in_many_splits(spark, workdir):
    # Made-up archives of several splits, with stored and compressed members, one twice, an empty one and a comment.
    rng = random.Random(8)
    noise = bytes(rng.choices(range(256), k=90_000))
    text = "".join(f"{rng.random()},{i}\n" for i in range(9000)).encode()
    want = []
    for archive, ending in (("a.zip", b""), ("b.zip", b"end\n"), ("c.zip", b"\n\n")):
        with zipfile.ZipFile(f"{workdir}/{archive}", "w") as zf:
            for name, content in (("x/", b""), ("n.bin", noise), ("t.csv", text), ("none", b""), ("x/t.csv", text[:-1]), ("last", b"\n\nz")):
                zf.writestr(name, content, zipfile.ZIP_DEFLATED if len(name) % 2 else zipfile.ZIP_STORED)
                parts = content.split(b"\n")
                want += [(archive, name, i, _decoded(p)) for i, p in enumerate(parts[:-1] if parts[-1] == b"" else parts, 1)]
            zf.comment = ending
    os.makedirs(f"{workdir}/old")
    shutil.copy(f"{workdir}/a.zip", f"{workdir}/old/a.zip")
    settings = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pieces = archives.read_pieces(spark, f"{workdir}/*.zip").toPandas().sort_values("start")
        got = archives.read_zip_archives(spark, workdir, batch_rows=1000).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for archive, part in pieces.groupby("archive"):
        with open(f"{workdir}/{archive}", "rb") as f:
            assert b"".join(map(bytes, part.content)) == f.read()
    order = lambda r: tuple(r)[:3]
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_damaged_archives_are_refused(spark, workdir):
    with zipfile.ZipFile(f"{workdir}/a.zip", "w") as zf:
        zf.writestr("x.csv", b"a,b\n" * 100)
    with open(f"{workdir}/a.zip", "r+b") as f:
        f.seek(60)
        f.write(b"!")
    with pytest.raises(Exception, match="damaged"):
        archives.read_zip_archives(spark, workdir).collect()


def _decoded(line: bytes):
    try:
        return line.decode()
    except UnicodeDecodeError:
        return None


def test_months_land_from_a_folder_of_archives(spark, workdir):
    # Made-up archives: a good month in two members, a month with bytes that are no text, and one without CSV.
    header = ",".join(schemas.TRIP_COLUMNS)
    line = '"{}","classic_bike",2024-0{}-05 08:00:00,2024-0{}-05 08:10:00,"A, \u00e9","1","B","2",40,-74,40,-74,"member"'
    good = [f"{header}\r\n{line.format(r, m, m)}\r\n".encode() for r, m in (("r1", 1), ("r2", 1), ("r3", 2))]
    members = {
        "202401-trips.zip": {"a/x.csv": good[0], "b/x.CSV": good[1], "c.csv": good[2].rstrip(b"\n")},
        "202402-trips.zip": {"x.csv": good[2] + b"\xff" + good[2].split(b"\n")[1]},
        "202403-trips.zip": {"notes.txt": b"\xff\n"},
        "other.zip": {"x.csv": good[0]},
    }
    for archive, files in members.items():
        with zipfile.ZipFile(f"{workdir}/{archive}", "w") as zf:
            for i, (name, content) in enumerate(files.items()):
                zf.writestr(name, content, zipfile.ZIP_DEFLATED if i else zipfile.ZIP_STORED)
    for _ in range(2):
        report = jobs.land_zip_archives(spark, workdir, f"{workdir}/landing").collect()
        assert sorted(map(tuple, report)) == [
            ("202401", "landed", 3, 2, 1),
            ("202402", "malformed", 2, None, None),
            ("202403", "no_csv_member", 0, None, None),
        ]
        got = landing.read_landing(spark, f"{workdir}/landing").collect()
        assert sorted((r.ride_id, r.start_station_name, r.partition_month) for r in got) == [
            ("r1", "A, \u00e9", "202401"),
            ("r2", "A, \u00e9", "202401"),
        ]
