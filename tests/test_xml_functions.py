"""Line-level XML rules and casts on small made-up lines."""

import brute
import pytest
from pyspark.sql import functions as F

from qaclust.functions import casts, xml
from qaclust.operators import ingest as ing
from qaclust.sources.specs import spec_from_ddl

# Made-up dump lines for the tests, including deliberately broken ones.
LINES = [
    '﻿<?xml version="1.0" encoding="utf-8"?>',
    "<users>",
    "  ",
    "",
    "\t<?XML version='1.0'?>\r",
    ' </USERS> \r',
    '  <row Id="1" Name="a &amp; b" Note="x&#xA;y&#9;z" />',
    '  <row Id="2" Name="&amp;lt;" Note="&#x1F600;&#65;&quot;" />\r',
    "  <row Id='3' Name='say \"hi\"' Note=\" \" />",
    '  <row id="4" NAME=" padded " />',
    '  <row Id="5" Name="a & b" />',
    '  <row Id="6" Name="a < b" />',
    '  <row Id="7" Name="x" /><row Id="8" />',
    '  <row Id="9" Name="cut',
    '  <rowId=10" Name="x" />',
    '  <row Id="11" Id="12" />',
    '  <row Id="13" Name="&#0;" />',
    '  <row Id="14" Name="&bogus;" />',
    '  <row/>',
    '  <row Id="15"></row>',
    '  <other Id="16" />',
    '  <row Id="17" Name="tab\there" />',
    '  <row Id="18" Name="&#x000000041;&#00000000066;" />',
    '  <row Id="19" Name="' + "&lt;p&gt; text " * 20000 + '" />',
    '  <row Id="20" Name="bell \x07" />',
    '  <row Id="21" Name="no character \uffff" />',
    "  <row Id='22' Name='\x7f \U0001F600 \ufffd' />",
    '\ufeff  <row Id="23" Name="marked" />\r',
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([(i, "t/2024-03-31/T-00000.xml", l) for i, l in enumerate(LINES)],
                                 "line_id long, file string, line string")


def test_envelope_and_well_formedness_match_expat(spark, lines):
    spec = spec_from_ddl("t", "t_dump", "users", "Id STRING, Name STRING, Note STRING")
    got = {r["line_id"]: r for r in ing.shred(lines, "users", ["Id", "Name", "Note"]).collect()}
    for i, line in enumerate(LINES):
        value = brute.clean(line)
        if brute.is_envelope(value, spec.root):
            assert i not in got, line
            continue
        attrs = brute.parse_element(value)
        assert got[i]["well_formed"] == (attrs is not None), line
        if attrs is not None:
            for name in ("Id", "Name", "Note"):
                assert got[i][name] == brute.attribute(attrs, name), (line, name)


def test_decoding_examples(spark, lines):
    got = {r["line_id"]: r for r in ing.shred(lines, "users", ["Id", "Name", "Note"]).collect()}
    assert got[6]["Name"] == "a & b" and got[6]["Note"] == "x\ny\tz"
    assert got[7]["Name"] == "&lt;" and got[7]["Note"] == "\U0001F600A\""
    assert got[8]["Name"] == 'say "hi"' and got[8]["Note"] == " "
    assert got[9]["Id"] == "4" and got[9]["Name"] == " padded "       # names match ignoring case
    assert got[21]["Name"] == "tab here"                             # literal tab normalised
    assert not any(got[i]["well_formed"] for i in (10, 11, 12, 13, 14, 15, 16, 17, 18))
    assert got[19]["well_formed"] and got[20]["well_formed"]


INT_CASES = {"12": 12, "+5": 5, "-7": -7, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648,
             None: -1, "": -1, "abc": -1, " 12 ": -1, "1.5": -1, "1e3": -1, "2147483648": -1,
             "４２": -1, "12\n": -1, "-1": -1}


def test_int_or_sentinel(spark):
    df = spark.createDataFrame([(k,) for k in INT_CASES], "raw string")
    got = dict(df.select("raw", F.expr(casts.int_or_sentinel("raw")).alias("v")).collect())
    assert got == INT_CASES


DATE_CASES = {"1970-01-01T23:59:59.999": 0, "1969-12-31T12:00:00.000": 0, "2008-07-31T14:22:31.287": 14091,
              "2016-02-29T23:59:59.999": 16860, "1969-12-30T00:00:00.000": -2, None: None, "": None,
              "2008-07-31T14:22:31": None, "2015-02-30T00:00:00.000": None,
              "2008-07-31T14:22:31.287Z": None, "2008-07-31 14:22:31.287": None, "2008-07-31T24:00:00.000": None}


def test_epoch_days(spark):
    df = spark.createDataFrame([(k,) for k in DATE_CASES], "raw string")
    got = dict(df.select("raw", F.expr(casts.epoch_days("raw")).alias("d")).collect())
    assert got == DATE_CASES
    for raw, days in DATE_CASES.items():
        assert brute.epoch_days(raw) == days


def test_session_time_zone_does_not_matter(spark):
    df = spark.createDataFrame([("2008-07-31T23:30:00.000",)], "raw string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(F.expr(casts.epoch_days("raw"))).first()[0] == 14091
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_sql_literal_round_trip(spark):
    for s in [xml.ATTRIBUTE, xml.ELEMENT, xml.REFERENCE, "it's \\ \"q\" \t\n"]:
        assert spark.sql(f"SELECT {xml.sql_str(s)}").first()[0] == s


def test_long_values_do_not_overflow_the_regex_stack(spark):
    body = "&lt;p&gt;" * 20000 + "x" * 50000
    line = f'  <row Id="1" Body="{body}" />'
    df = spark.createDataFrame([(0, "t/2024-03-31/T.xml", line)], "line_id long, file string, line string")
    r = ing.shred(df, "users", ["Body"]).first()
    assert r["well_formed"] and r["Body"] == "<p>" * 20000 + "x" * 50000


def test_plainly_written_lines_are_split_as_others_are_lexed(spark):
    # Made-up lines; the same attributes with a second space before the first are not written plainly.
    attributes = ['Id="1" Name="a" Note=""', 'Id="1" Note=" id=" Name="x"', "Id=\"2\" Note=\"it's Name='q' &lt;b&gt;&amp;lt;&#xA;\"",
                  'Id="3" Id="4"', 'iD="5" NAME=" b " Note="Id"', 'Id="6" Name="￿"', 'Id="7" Note="a&b"', 'Id="8" Note="İ = "']
    rows = [(2 * n + wide, "f", f"  <row {' ' * wide}{a} />") for n, a in enumerate(attributes) for wide in (0, 1)]
    lines = spark.createDataFrame(rows, "line_id long, file string, line string")
    plain = {r[0] for r in lines.where(f"{xml.plain_attributes('line')} IS NOT NULL").select("line_id").collect()}
    assert plain == {0, 4, 6, 8, 10, 14}
    got = {r["line_id"]: (r["well_formed"], r["Id"], r["Name"], r["Note"]) for r in ing.shred(lines, "users", ["Id", "Name", "Note"]).collect()}
    assert all(got[2 * n] == got[2 * n + 1] for n in range(len(attributes)))
    assert got[0] == (True, "1", "a", "") and got[4] == (True, "2", None, "it's Name='q' <b>&lt;\n") and not got[6][0]
