"""The export-line parser agrees with Python's csv module, line by line."""

from __future__ import annotations

import csv
import datetime as dt

import pyarrow.parquet as pq
import pytest

from vantage.sources import trending as src

HEADER = ",".join(src.EXPORT_COLUMNS)


def _record(video_id="abc", date="19.14.11", title="t", category="Music", views="100", country="GB"):
    fields = [video_id, date, title, "chan", "10", category, "2019-11-01T00:00:00.000Z", "tag", views,
              "1", "2", "3", "http://x", "False", "False", "False", "desc", country]
    return fields


def _line(fields):
    out = []
    for f in fields:
        if any(ch in f for ch in ',"') or f != f.strip():
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


# Made-up export lines exercising quoting, empty fields, short and malformed records.
TRICKY = [
    HEADER,
    "",
    _line(_record(title='He said "hi", then left')),
    _line(_record(title=" padded ", category="")),
    _line(_record(video_id=" abc\t", views=" 123 ", country="GB ")),
    _line(_record(date="19.31.11")),
    _line(_record(views="n/a")),
    _line(_record(video_id="  ")),
    "abc,19.14.11,short",
    'abc,19.14.11,"unterminated, quote',
    _line(_record(title="")),
]


def _expected(line: str):
    """Expected outcome per the parsing rules, using Python's csv module as the field splitter."""
    if line == "":
        return ("empty",)
    fields = next(csv.reader([line]))
    if fields and fields[0] == "video_id":
        return ("header",)
    if len(fields) < 18:
        return ("reject", "short_record")
    vid, date, views = fields[0].strip(), fields[1].strip(), fields[8].strip()
    if vid == "":
        return ("reject", "empty_video_id")
    try:
        if len(date) != 8 or date[2] != "." or date[5] != "." or not (date[:2] + date[3:5] + date[6:]).isdigit():
            raise ValueError
        d = dt.date(2000 + int(date[:2]), int(date[6:]), int(date[3:5]))
    except ValueError:
        return ("reject", "bad_date")
    if not views.isdigit() or int(views) >= 2**63:
        return ("reject", "bad_views")
    return ("ok", vid, d, fields[5] or None, int(views), fields[17].strip())


def _check(spark, lines):
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = {r.line_no: ("ok", r.video_id, r.trending_date, r.category, r.views, r.country)
              for r in src.parse_trending_lines(df).collect()}
    rejected = {r.line_no: ("reject", r.reason) for r in src.trending_line_rejects(df).collect()}
    assert not set(parsed) & set(rejected)
    for i, line in enumerate(lines):
        want = _expected(line)
        got = parsed.get(i + 1) or rejected.get(i + 1) or (("empty",) if line == "" else ("header",))
        assert got == want, (line[:120], got, want)


def test_tricky_lines(spark):
    _check(spark, TRICKY)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_every_stored_line(spark, data_root, folder):
    lines = pq.read_table(f"{data_root}/{folder}/trending_lines.parquet", columns=["line"]).column("line").to_pylist()
    _check(spark, lines)


def test_record_fields_are_kept_as_stored(spark):
    line = _line(_record(video_id=" abc", category="Music ", country="GB"))
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string")
    (row,) = src.export_record_fields(df).collect()
    assert (row.video_id, row.category, row.country) == (" abc", "Music ", "GB")


@pytest.mark.parametrize("fields", [18, 19, 24, 60])
def test_long_records_are_accepted_with_the_last_field_as_country(spark, fields):
    record = _line(_record(country="XX"))
    long = record.rsplit(",", 1)[0] + ",XX" + "".join(f',"x{i}, ""y"""' for i in range(fields - 19)) + ("," if fields > 18 else "")
    long = long + "GB" if fields > 18 else record.rsplit(",", 1)[0] + ",GB"
    header = ",".join([*src.EXPORT_COLUMNS, *(f"more{i}" for i in range(fields - 18))])
    df = spark.createDataFrame([("f", 1, header), ("f", 2, long)], "file_name string, line_no long, line string")
    assert [(r.line_no, r.country) for r in src.parse_trending_lines(df).collect()] == [(2, "GB")]
    assert src.trending_line_rejects(df).count() == 0
