"""Column rules on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crease import rules
from crease.functions import match_day, match_margin, missing_to_null, result_code, roster, season_year, win_flag
from crease.sources import files


def column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_season_years(spark):
    labels = ["2007/08", "2009/10", "2020/2021", "2020/21", "2008/09", "2012/13", "2016", None]
    assert column(spark, labels, season_year) == [2008, 2010, 2020, 2020, 2008, 2012, 2016, None]


def test_malformed_season_raises(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        column(spark, ["twenty-twelve"], season_year)


def test_result_codes_ignore_case_not_spaces(spark):
    labels = ["Runs", "RUN", "runs", "Wickets", "wicket", "WICKETS", " runs", "SuperOver", "NoResults", None]
    assert column(spark, labels, result_code) == [
        "batting_1", "batting_1", "batting_1", "batting_2", "batting_2", "batting_2", " runs", "SuperOver",
        "NoResults", None]


def test_margins(spark):
    assert column(spark, [12.0, 5.9, -2.5, None, float("nan")], match_margin, "double") == [12, 5, -2, -1, -1]


def test_every_missing_token_is_null(spark):
    values = list(rules.MISSING_TOKENS) + ["", "None", " NA", "na", "0"]
    got = column(spark, values, missing_to_null)
    assert got[: len(rules.MISSING_TOKENS) + 1] == [None] * (len(rules.MISSING_TOKENS) + 1)
    assert got[len(rules.MISSING_TOKENS) + 1:] == ["None", " NA", "na", "0"]


def test_rosters_split_on_bare_commas(spark):
    got = column(spark, ["['A. One', 'B. Two']", "solo", "a,,b,", None], roster)
    assert got == [["['A. One'", " 'B. Two']"], ["solo"], ["a", "", "b", ""], None]


def test_win_flag_and_day(spark):
    df = spark.createDataFrame([("X", "X"), ("X", "Y"), ("X", None), (None, None)], "t string, w string")
    assert [r[0] for r in df.select(win_flag(F.col("t"), F.col("w"))).collect()] == [1, 0, 0, 0]
    assert column(spark, ["2008-04-18", None], match_day) == [dt.datetime(2008, 4, 18), None]


def test_quoted_line_break_stays_in_field(spark, scratch):
    folder = os.path.join(scratch, f"nl-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    header = ",".join(f"c{i}" for i in range(20))
    # Made-up match row whose venue holds a line break inside quotes.
    cells = ["1", "Town", "2016-04-09", "2016", "1", "A", "B", '"North\nOval"', "A", "bat", "N", "A", "Runs", "3",
             "NA", "P", '"[x, y]"', "NA", "U1", "U2"]
    with open(os.path.join(folder, "m.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + ",".join(cells) + "\n")
    rows = files.read_csv(spark, folder, "match", multi_line=True).collect()
    assert len(rows) == 1 and rows[0].venue == "North\nOval" and rows[0].team1_players == "[x, y]"
    assert rows[0].team2_players is None and rows[0].margin == 3.0
