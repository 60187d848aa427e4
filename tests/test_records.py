"""Tests for parsing delimited lines. The malformed lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col
from reelspark.functions.text import as_integer, as_number
from reelspark.operators import records
from reelspark.sources.text_files import read_lines
from tests.comparing import collect_sorted_rows
from tests.datasets import INVALID_INTEGERS, INVALID_NUMBERS, create_df


def lines(spark, *texts):
    return create_df(spark, "line STRING", [(text,) for text in texts])


def test_as_integer_accepts_only_signed_ascii_digits_within_64_bits(spark):
    valid = {"0012": 12, "+5": 5, "-9223372036854775808": -(2**63), "0" * 30 + "7": 7}
    parsed = lines(spark, *valid, *INVALID_INTEGERS, "5\n").select(
        "line", as_integer(col("line"))
    )
    assert {
        text: value for text, value in parsed.collect() if value is not None
    } == valid


def test_as_number_accepts_only_finite_decimals(spark):
    valid = {"4": 4.0, "4.": 4.0, "-.5": -0.5, "+35E-1": 3.5}
    parsed = lines(spark, *valid, *INVALID_NUMBERS, "1" * 5000 + "x").select(
        "line", as_number(col("line"))
    )
    assert {
        text: value for text, value in parsed.collect() if value is not None
    } == valid


def test_fields_are_trimmed_and_extra_fields_ignored(spark):
    parsed = records.parse_records(
        lines(spark, ' 3\t,7, "slow"  ,2147483648,web\r', "3,7,,5"),
        records.TAG_LINE_FORMAT,
    )
    assert collect_sorted_rows(parsed) == [(3, 7, "", 5), (3, 7, '"slow" ', 2**31)]


def test_empty_trailing_field_is_preserved(spark):
    assert (
        records.parse_records(
            lines(spark, "7^a^b^c^d^e^f^g^h^"), records.MOVIE_LINE_FORMAT
        )
        .first()
        .actors
        == ""
    )


def test_flag_mode_reports_first_parse_error(spark):
    expected_reasons = {
        "": "short",
        "x,y,z": "short",
        "uid,mid,score,ts": "uid",
        "1,2.0,x,4": "mid",
        "1,2,NaN,x": "score",
        "1,2,3,": "ts",
    }
    flagged = records.parse_records(
        lines(spark, *expected_reasons, "1,2,3,4"), records.RATING_LINE_FORMAT, "flag"
    )
    assert dict(flagged.select("line", "reason").collect()) == {
        **expected_reasons,
        None: None,
    }


def test_fail_mode_raises_with_malformed_line_even_on_count(spark):
    with pytest.raises(
        SparkRuntimeException, match=r"malformed line \(score\): 1,2,good,4"
    ):
        records.parse_records(
            lines(spark, "1,2,3,4", "1,2,good,4"), records.RATING_LINE_FORMAT
        ).count()


def test_unknown_error_mode_is_rejected(spark):
    with pytest.raises(ValueError, match="on_error"):
        records.parse_records(lines(spark, ""), records.RATING_LINE_FORMAT, "ignore")


def test_read_lines_includes_source_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"1,2\r\n\r\n")
    (tmp_path / "b c+d.csv").write_bytes(b"3")
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        ("a.csv", ""),
        ("a.csv", "1,2"),
        ("b c+d.csv", "3"),
    ]
