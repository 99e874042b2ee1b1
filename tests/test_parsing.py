"""Line parsers: the integer, pair, fact, dimension and contact rules."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from helpers import lines_df, rows
from linemill.functions import parse_long, strip_controls
from linemill.operators import records

NUMBER_LINES = ["3", "-10", "", " 5 \r", "6", "9", "+12", "007", "\t", "1.5", "x", "1e3", "12 34", "4\xa0",
                "99999999999999999999", "9223372036854775807", "-9223372036854775808", "１２"]


def test_load_numbers_rules(spark):
    df = lines_df(spark, NUMBER_LINES)
    got = [v for (v,) in rows(records.load_numbers(df, on_error="drop"), "value")]
    assert got == sorted([3, -10, 5, 6, 9, 12, 7, 9223372036854775807, -9223372036854775808])


def test_number_rejects_partition_the_non_blank_lines(spark):
    df = lines_df(spark, NUMBER_LINES)
    rejected = {line for (line,) in rows(records.number_line_rejects(df), "line")}
    assert rejected == {"1.5", "x", "1e3", "12 34", "4\xa0", "99999999999999999999", "１２"}
    parsed = records.load_numbers(df, on_error="drop").count()
    blank = 2
    assert parsed + len(rejected) + blank == len(NUMBER_LINES)


def test_load_numbers_fails_by_default(spark):
    df = lines_df(spark, ["1", "x"])
    with pytest.raises(PySparkException):
        records.load_numbers(df).collect()


def test_load_numbers_fail_mode_passes_clean_input(spark):
    df = lines_df(spark, ["1", " 2", "", "+3"])
    assert rows(records.load_numbers(df), "value") == [(1,), (2,), (3,)]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+- \t\r.x\xa0\x7f", max_size=8), min_size=1, max_size=12))
def test_integer_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_long(strip_controls("s"))).collect()]
    for text, value in zip(texts, got):
        core = text.strip("".join(chr(c) for c in range(0x21)))
        body = core[1:] if core[:1] in "+-" else core
        ok = body != "" and body.isascii() and body.isdigit() and -(2**63) <= int(core) < 2**63
        assert value == (int(core) if ok else None), text


def test_pairs(spark):
    df = lines_df(spark, [" 7 , 3 ,extra", "20001,1", "", "7", "x,1", "7;3", ",4", "5,", "1,2\r", "-5,2"])
    assert rows(records.load_pairs(df, on_error="drop"), "k", "v") == [(-5, 2), (1, 2), (7, 3), (20001, 1)]
    assert len(rows(records.pair_line_rejects(df))) == 6
    with pytest.raises(PySparkException):
        records.load_pairs(df).collect()


def test_pairs_outside_32_bits_are_malformed_for_int(spark):
    df = lines_df(spark, ["1,2", "2147483648,1", "1,-2147483649", "-2147483648,2147483647"])
    got = records.load_pairs(df, on_error="drop", type_name="int")
    assert dict(got.dtypes) == {"file_path": "string", "line_no": "bigint", "k": "int", "v": "int"}
    assert rows(got, "k", "v") == [(-2147483648, 2147483647), (1, 2)]


FACTS = ["Beijing Red Star 1", "Shenzhen Thunder 3", "Velor Motors Union 12", "Acme 007", "Trail  5  \r", "Lone",
         "12", "", "Tab\t9", "Big 4294967296", "Ends in word x", "Bad -", "Plus +4"]


def test_extract_trailing_key(spark):
    got = rows(records.extract_trailing_key(lines_df(spark, FACTS), on_error="drop"), "name", "id")
    assert got == sorted([("Beijing Red Star", 1), ("Shenzhen Thunder", 3), ("Velor Motors Union", 12), ("Acme", 7),
                          ("Trail ", 5), ("", 12), ("Plus", 4)])
    rejected = {line for (line,) in rows(records.fact_line_rejects(lines_df(spark, FACTS)), "line")}
    assert rejected == {"Lone", "", "Tab\t9", "Big 4294967296", "Ends in word x", "Bad -"}


def test_parse_addresses(spark):
    dim = spark.createDataFrame(
        [(1, "1 Beijing"), (2, "5 Port Alder "), (3, "7"), (4, "8\tTab Town"), (5, "x9 Lettered"), (6, ""),
         (7, "3  Double  Space"), (8, "4 \t "), (9, "+6 Plus")],
        "line_no bigint, line string",
    )
    got = rows(records.parse_addresses(dim, on_error="drop"), "line_no", "id", "place")
    assert got == [(1, 1, "Beijing"), (2, 5, "Port Alder"), (7, 3, "Double  Space"), (9, 6, "Plus")]
    assert [n for (n,) in rows(records.address_line_rejects(dim), "line_no")] == [3, 4, 5, 6, 8]


def test_project_contacts(spark):
    df = lines_df(spark, ["1,Ana,x,Lima,0101", "2,Bo,y,Oslo,0202\r", "3,Cy,z,Lima,0303,extra", "4,\"Q, R\",z,Rome,9",
                          "5,Ed,z,Nova/Tarn,1", "6,Fa,z,,2", "7,Gi,z,Tail ,3", "8,Four,fields,only", ""])
    got = rows(records.project_contacts(df, on_error="drop"))
    assert got == sorted([("Lima", "Name:Ana, Tel:0101"), ("Oslo", "Name:Bo, Tel:0202"), ("Lima", "Name:Cy, Tel:0303"),
                          ("z", "Name:\"Q, Tel:Rome"), ("Nova/Tarn", "Name:Ed, Tel:1"), ("", "Name:Fa, Tel:2"),
                          ("Tail ", "Name:Gi, Tel:3")])
    assert [line for (line,) in rows(records.contact_line_rejects(df), "line")] == ["", "8,Four,fields,only"]


RECORDS = [(7, "a#x#file1"), (7, "b#x#file2"), (42, "c#x#file1"), (-3, "d##file10"), (100, "e#x#file2#more"),
           (8, "f#x#file1"), (9, "nohash"), (10, "two#fields"), (11, "g#x# file1"), (12, "h#x#FILE1"), (7, "a#x#file1")]


def test_lookups(spark):
    df = spark.createDataFrame(RECORDS, "key bigint, value string")
    assert rows(records.lookup_by_key(df, "7"), "value") == [("a#x#file1",), ("a#x#file1",), ("b#x#file2",)]
    assert records.lookup_by_key(df, "007").count() == 0
    assert records.lookup_by_key(df, " 7").count() == 0
    assert rows(records.lookup_by_key(df, "-3"), "value") == [("d##file10",)]
    assert rows(records.lookup_by_source(df, "file1"), "value") == [("a#x#file1",), ("a#x#file1",), ("c#x#file1",), ("f#x#file1",)]
    assert rows(records.lookup_by_source_and_key(df, "file2", "7"), "value") == [("b#x#file2",)]


def test_key_lookup_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "records")
    spark.createDataFrame(RECORDS, "key bigint, value string").write.parquet(path)
    plan = records.lookup_by_key(spark.read.parquet(path), "7")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,7)]" in plan


def test_project_fields_generic(spark):
    df = lines_df(spark, ["1,Ana,x,Lima,0101", "2#Bo", "3,Cy,z,Oslo,0303\r"])
    got = rows(records.project_fields(df, 3, "Name:%s, Tel:%s", (1, 4), on_error="drop"))
    assert got == [("Lima", "Name:Ana, Tel:0101"), ("Oslo", "Name:Cy, Tel:0303")]
    hashed = rows(records.project_fields(lines_df(spark, ["a#b#c"]), 2, "%s-%s", (0, 1), sep="#"))
    assert hashed == [("c", "a-b")]


@pytest.mark.parametrize("parse", [records.extract_trailing_key, records.project_contacts])
def test_line_parsers_fail_by_default(spark, parse):
    with pytest.raises(PySparkException):
        parse(lines_df(spark, ["ok 1", ""])).collect()


def test_address_parser_fails_by_default(spark):
    dim = spark.createDataFrame([(1, "1 Beijing"), (2, "7")], "line_no bigint, line string")
    with pytest.raises(PySparkException):
        records.parse_addresses(dim).collect()
