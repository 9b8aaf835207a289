"""The text ingest against a plain-Python reading of the same acceptance rule."""

import math
import re

import pytest

from clickcvr.plans.ingest import ingest_click_files, ingest_lines
from clickcvr.sources import text_log
from clickcvr.sources.text_log import CLICK_TYPES, TYPED_COLUMNS
from tests.oracle import duck

INT = re.compile(r"^-?[0-9]+$")
DEC = re.compile(r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$")


def brute_force(lines):
    """Row-by-row reading of the rule, for small inputs."""
    headers = {}
    for f, n, line in lines:
        if n == 1 and line is not None:
            headers[f] = line[:-1] if line.endswith("\r") else line
    accepted, rejected = {}, set()
    for f, n, line in lines:
        if line is None:
            rejected.add((f, n))
            continue
        text = line[:-1] if line.endswith("\r") else line
        head = headers.get(f)
        if text.strip() == "" or text == head:
            continue
        names = head.split(" ")
        fields = text.split(" ")
        if len(fields) != len(names):
            rejected.add((f, n))
            continue
        row, ok = {}, True
        for name, raw in zip(names, fields):
            t = CLICK_TYPES.get(name)
            if t is None:
                continue
            kind = t.simpleString()
            if kind == "string":
                row[name] = raw if raw != "" else None
            elif kind in ("int", "bigint"):
                bound = 2**31 if kind == "int" else 2**63
                if not INT.match(raw) or not -bound <= int(raw) < bound:
                    ok = False
                else:
                    row[name] = int(raw)
            else:
                if not DEC.match(raw) or not math.isfinite(float(raw)):
                    ok = False
                else:
                    row[name] = float(raw)
        if ok:
            accepted[(f, n)] = row
        else:
            rejected.add((f, n))
    return accepted, rejected


@pytest.mark.parametrize("scale", ["sf001", "sf0001", "odd"])
def test_ingest_matches_brute_force(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    lines = duck(data_dir).execute("SELECT file_name, line_no, line FROM log_lines").fetchall()
    accepted, rejected = brute_force(lines)
    typed = ingest_click_files(spark, data_dir).collect()
    got = {(r["file_name"], r["line_no"]): r for r in typed}
    assert set(got) == set(accepted)
    for key, want in accepted.items():
        r = got[key]
        assert r["split"] in ("train", "test_a", "test_b")
        for c in TYPED_COLUMNS:
            assert r[c] == want.get(c), (key, c)
        if r["split"] != "train":
            assert r["is_trade"] is None


def test_quarantine_holds_each_rejected_line_once(spark, tmp_path):
    # Made-up lines for the test: a header, a good row, a short row, a bad number,
    # a blank line, a repeated header and a CRLF row.
    header = "instance_id user_id is_trade shop_review_positive_rate item_category_list"
    rows = [("adlog_train_01.txt", 1, header),
            ("adlog_train_01.txt", 2, "1 2 0 0.5 a;b"),
            ("adlog_train_01.txt", 3, "1 2 0"),
            ("adlog_train_01.txt", 4, "1 2 0 NaN a"),
            ("adlog_train_01.txt", 5, ""),
            ("adlog_train_01.txt", 6, header),
            ("adlog_train_01.txt", 7, "3 4 1 1e5 \r"),
            ("adlog_train_01.txt", 8, "3 −4 1 0.1 x")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    typed, quarantine = ingest_lines(lines, str(tmp_path / "out"))
    got = {r["line_no"]: r for r in typed.collect()}
    assert sorted(got) == [2, 7]
    assert got[7]["item_category_list"] is None and got[7]["shop_review_positive_rate"] == 1e5
    assert sorted(r["line_no"] for r in quarantine.collect()) == [3, 4, 8]


def test_text_files_round_trip(spark, sf0001, tmp_path):
    """Lines written out as files read back with the same names, numbers and text."""
    from clickcvr.sources.text_files import read_lines

    lines = duck(sf0001).execute(
        "SELECT file_name, line_no, line FROM log_lines ORDER BY file_name, line_no").fetchall()
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    for f, rows in by_file.items():
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        (tmp_path / f).write_bytes(("\n".join(t for _, t in rows) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["file_name"], r["line_no"], r["line"]) for r in got) == sorted(lines)


def test_carriage_return_after_digits_is_no_number(spark):
    # Deliberately corrupted fields: digits followed by a carriage return.
    fields = spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "x string")
    for pattern in (text_log.INTEGER_PATTERN, text_log.DECIMAL_PATTERN):
        assert [r[0] for r in fields.select(fields.x.rlike(pattern)).collect()] == [
            False, False, True]
