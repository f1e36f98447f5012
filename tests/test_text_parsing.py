import pytest
from pyspark.sql import functions as F

from facetrail.operators.quality import validate_attribute_lines
from facetrail.sources.text import (parse_attribute_lines, parse_bracket_map_text, parse_event_lines,
                                    parse_map_text, read_delimited, write_delimited)
from facetrail.workspace import new_folder


def lines(spark, *texts):
    return spark.createDataFrame([("f/2026-03-01/a.txt", i + 1, t) for i, t in enumerate(texts)],
                                 "file string, line_no bigint, line string")


def test_value_keeps_commas_and_empty_value(spark):
    rows = parse_attribute_lines(lines(spark, "u,1,note,a,b", "u,+007,note,", "", "u,-3,x, lead")).collect()
    got = [(r.serial_num, r.seq, r.name, r.value) for r in rows]
    assert got == [("u", 1, "note", "a,b"), ("u", 7, "note", ""), ("u", -3, "x", " lead")]


def test_seq_may_take_all_64_bits_or_lead_with_zeros(spark):
    rows = parse_attribute_lines(lines(spark, "u,9223372036854775807,n,v", "u,-9223372036854775808,n,", f"u,{'0' * 30}7,n,v")).collect()
    assert [(r.seq, r.value) for r in rows] == [(2**63 - 1, "v"), (-2**63, ""), (7, "v")]


@pytest.mark.parametrize("bad", ["u,1,note", "u,x,note,a", "u, 1,note,a", "u,99999999999999999999,n,v"])
def test_malformed_attribute_line_fails_even_when_unselected(spark, bad):
    df = parse_attribute_lines(lines(spark, "u,1,ok,v", bad))
    with pytest.raises(Exception, match="malformed attribute line"):
        df.select("serial_num").count()


def test_event_status_is_untrimmed_rest(spark):
    rows = parse_event_lines(lines(spark, "a,1,F,HDD-ERR 0x3F", "b,2,F ", "c,3,", "")).collect()
    assert [(r.serial_num, r.seq, r.status) for r in rows] == [("a", 1, "F,HDD-ERR 0x3F"), ("b", 2, "F "), ("c", 3, "")]


def test_validation_reasons_in_order(spark):
    # Upload lines below are made up for the test, including the corrupted ones.
    df = validate_attribute_lines(lines(spark, "u,1,n,v", "u,1,n", "u,5.0,n,v", ",1,n,v", "u,1,,v",
                                        "serial_num,seq,name,value", "u,2,n,", "", "﻿u,3,n,v\r"))
    got = {r.line_no: (r.reason, r.value) for r in df.collect()}
    assert got == {1: (None, "v"), 2: ("missing_field", None), 3: ("bad_seq", None), 4: ("empty_serial", None),
                   5: ("empty_name", None), 6: ("bad_seq", None), 7: (None, None), 9: (None, "v\r")}


def test_map_text_rules(spark):
    df = parse_map_text(lines(spark, "s1,P,a#1:b#:c", "s2,,", "s3,F,k#v#w"))
    got = {r.serial_num: (r.status, r.attr) for r in df.collect()}
    assert got == {"s1": ("P", {"a": "1", "b": "", "c": None}), "s2": ("", {}), "s3": ("F", {"k": "v#w"})}


def test_bracket_map_text(spark):
    df = parse_bracket_map_text(lines(spark, "s1\tP\t[a#1,b#,c]", "s2\t\t[]"))
    got = {r.serial_num: (r.status, r.attrs) for r in df.collect()}
    assert got == {"s1": ("P", {"a": "1", "b": "", "c": None}), "s2": ("", {})}


def test_repeated_key_fails(spark):
    with pytest.raises(Exception):
        parse_map_text(lines(spark, "s1,P,a#1:a#2")).collect()


def test_delimited_round_trip_keeps_empty_text(spark):
    src = spark.createDataFrame([("1", "0x1", "", 10), ("2", "0x2", "über/ä", 11)],
                                "user_id string, session_id string, page string, time bigint")
    dst = new_folder(spark, "t")
    write_delimited(src, dst)
    back = read_delimited(spark, dst, "user_id string, session_id string, page string, time bigint")
    assert sorted(back.collect()) == sorted(src.collect())


def test_crlf_lines_keep_the_carriage_return(spark):
    rows = parse_attribute_lines(lines(spark, "u,1,fw,a\r", "u,2,note,\r")).collect()
    assert [r.value for r in rows] == ["a\r", "\r"]
    ev = parse_event_lines(lines(spark, "u,3,P\r")).first()
    assert ev.status == "P\r"


def test_text_file_readers(spark, tmp_path):
    from facetrail.sources.text import read_attribute_log, read_bracket_map_table, read_event_log, read_map_table
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "attr.txt").write_bytes(b"u,1,fw,a,b\r\n\r\nu,+2,fw,\r\n")
    (tmp_path / "e").mkdir()
    (tmp_path / "e" / "evt.txt").write_text("u,3,F,HDD\n")
    (tmp_path / "m").mkdir()
    (tmp_path / "m" / "h.txt").write_text("s1,P,a#1:b\n")
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "p.txt").write_text("s1\tP\t[a#1,b#]\n")
    assert sorted(tuple(r) for r in read_attribute_log(spark, str(tmp_path / "a")).collect()) == [
        ("u", 1, "fw", "a,b"), ("u", 2, "fw", "")]
    assert [tuple(r) for r in read_event_log(spark, str(tmp_path / "e")).collect()] == [("u", 3, "F,HDD")]
    assert read_map_table(spark, str(tmp_path / "m")).first().attr == {"a": "1", "b": None}
    assert read_bracket_map_table(spark, str(tmp_path / "b")).first().attrs == {"a": "1", "b": ""}


def test_a_line_break_after_a_step_number_is_no_digit(spark):
    # Made-up uploads: a carriage return or line feed ends the second field.
    rows = spark.createDataFrame([("f", i, f"u,{seq},n,v") for i, seq in enumerate(["7", "7\r", "7\n", "\r7", "+07"])],
                                 "file string, line_no bigint, line string")
    assert [r.reason for r in validate_attribute_lines(rows).orderBy("line_no").collect()] == [None, "bad_seq", "bad_seq", "bad_seq", None]
