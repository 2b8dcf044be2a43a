"""Landed CSV lines: positional split, strict numeric coercion, refusing bad files."""

from __future__ import annotations

import pytest

from connwatch import spec
from connwatch.sources import csv_lines


def _line(**overrides):
    # Made-up CSV lines for these tests; overrides inject deliberately bad fields.
    vals = {c: "0" for c in spec.FEATURES}
    vals.update(protocol_type="tcp", service="http", flag="SF", serror_rate="0.50", label="normal", level="20")
    vals.update(overrides)
    return ",".join(vals.get(c, "") for c in spec.FEATURES + ["label", "level"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_split_nulls_short_rows_and_carriage_return(spark):
    full = _line(duration="")
    rows = [("f", 1, full + "\r"), ("f", 2, ""), ("f", 3, ",".join(full.split(",")[:40])), ("f", 4, full + ",x,y")]
    out = {r["line_no"]: r for r in csv_lines.read_connections_csv(_lines(spark, rows)).collect()}
    assert set(out) == {1, 3, 4}
    assert out[1]["duration"] is None and out[1]["label"] == "normal"
    assert out[3]["dst_host_srv_rerror_rate"] is None and out[3]["label"] is None
    assert out[4]["label"] == "normal"


def test_coerce_accepts_integral_decimals_and_na(spark):
    rows = [("f", 1, _line(duration="12.0", src_bytes="NA", serror_rate="1e-1"))]
    r = csv_lines.coerce_numeric(csv_lines.read_connections_csv(_lines(spark, rows))).collect()[0]
    assert r["duration"] == 12 and r["src_bytes"] is None and r["serror_rate"] == pytest.approx(0.1)


@pytest.mark.parametrize("bad", ["12.5", "abc", "0x1F", " 1", "1.2.3", "1e-25", "9e99"])
def test_coerce_fails_naming_the_column(spark, bad):
    rows = [("f", 1, _line()), ("f", 2, _line(hot=bad))]
    df = csv_lines.coerce_numeric(csv_lines.read_connections_csv(_lines(spark, rows)))
    with pytest.raises(Exception, match="column hot"):
        df.select("file_name").collect()


def test_load_refuses_whole_file_and_reports_it(spark):
    header = ",".join(spec.FEATURES + ["label", "level"])
    rows = [("a", 1, _line()), ("a", 2, _line(count="?")), ("b", 1, _line()), ("b", 2, _line(duration="7.0")),
            ("c", 1, header), ("c", 2, _line())]
    typed, refused = csv_lines.load_connection_csv(_lines(spark, rows))
    assert sorted((r["file_name"], r["line_no"]) for r in typed.collect()) == [("b", 1), ("b", 2)]
    rep = {r["file_name"]: (r["line_no"], r["column_name"]) for r in refused.collect()}
    assert rep == {"a": (2, "count"), "c": (1, "duration")}
    errors = csv_lines.csv_parse_errors(csv_lines.read_connections_csv(_lines(spark, rows)))
    assert {r["file_name"] for r in errors.collect()} == {"a", "c"}
    assert errors.where("file_name = 'c'").count() == len(spec.NUMBER_FEATURES)
