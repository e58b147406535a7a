import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tallyshire.functions import dates, markup, numbers, paths, text
from tests.support.tables import utc


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input to its expected value."""

    def check_cases(expression, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"x {data_type}"
        )
        results = [row[0] for row in input_df.select(expression(F.col("x"))).collect()]
        assert results == [expected for _, expected in cases]

    return check_cases


def test_whole_truncates_toward_zero_and_maps_null_and_non_finite_to_zero(check):
    invalid = [(value, 0) for value in (None, math.nan, math.inf, -math.inf)]
    check(
        numbers.whole,
        "double",
        [(10.9, 10), (-10.9, -10), (9e15, 9 * 10**15), *invalid],
    )


def test_whole_returns_null_on_bigint_overflow(check):
    check(
        numbers.whole,
        "double",
        [(2.0**63, None), (-1e300, None), (-(2.0**63), -(2**63))],
    )


def test_integer_divide_or_zero_is_exact_and_handles_zero_divisor(check):
    cases = [
        ([100, 3], 33),
        ([-100, 3], -33),
        ([-5, 0], 0),
        ([0, 0], 0),
        ([None, 3], 0),
    ]
    cases.append(([2**62 + 1, 1], 2**62 + 1))
    check(
        lambda pair: numbers.integer_divide_or_zero(pair[0], pair[1]),
        "array<bigint>",
        cases,
    )


def test_row_sum_skips_nulls(check):
    cases = [([1, 2], 3), ([1, None], 1), ([None, None], 0)]
    check(lambda pair: numbers.row_sum([pair[0], pair[1]]), "array<bigint>", cases)


def test_parse_strict_number_rejects_formats_that_cast_accepts(check):
    invalid = [
        (value, None) for value in (" 1", "1\n", "+1", "1e3", "1d", "1.", ".5", "١", "")
    ]
    integers = [("-007", -7), ("2147483648", None), ("1.0", None), *invalid]
    check(lambda x: numbers.parse_strict_number(x, IntegerType()), "string", integers)
    doubles = [
        ("-1.50", -1.5),
        ("3", 3.0),
        ("9" * 400, None),
        ("Infinity", None),
        *invalid,
    ]
    check(lambda x: numbers.parse_strict_number(x, DoubleType()), "string", doubles)


def test_equal_width_bin_includes_upper_bound_in_last_bin(check):
    cases = [([0, 0, 12], 0), ([2, 0, 12], 1), ([12, 0, 12], 5)]
    cases += [([3, 3, 3], 0), ([None, 0, 1], None)]
    check(lambda x: numbers.equal_width_bin(x[0], x[1], x[2], 6), "array<int>", cases)


def test_utc_date_ignores_session_time_zone(check):
    cases = [
        (utc("2019-01-01 00:00"), date(2019, 1, 1)),
        (utc("1969-12-31 23:59:59.9"), date(1969, 12, 31)),
    ]
    check(dates.utc_date, "timestamp", cases)


def test_county_name_removes_capitalised_county_and_trims_whitespace(check):
    cases = [
        ("El Paso County", "El Paso"),
        ("Denver county", "Denver county"),
        ("\tCounty Lake County\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}", "Lake"),
        ("A County B", "A  B"),
    ]
    check(text.county_name, "string", cases)


def test_measure_name_truncates_at_first_dash_after_space(check):
    cases = [("Median Income - A - B", "median_income"), ("Non-Farm", "non-farm")]
    check(text.measure_name, "string", cases)


def test_get_line_supports_positive_and_negative_indices(check):
    check(
        lambda x: text.get_line(x, 2), "string", [("a\n80202\nb", "80202"), ("a", None)]
    )
    check(
        lambda x: text.get_line(x, -1),
        "string",
        [("a\n80202\nb", "b"), ("a", "a"), ("a\n", "")],
    )


def test_zip_number_allows_padding_and_zero_fractional_part(check):
    valid = [(value, 80202) for value in ("80202", "80202.00", "\t080202 \n")]
    invalid = [
        (value, None)
        for value in ("80202-1234", "80202d", "80202.5", "1" * 16, "", None)
    ]
    check(text.zip_number, "string", valid + invalid)


def test_leading_number_parses_all_leading_digits_or_returns_null(check):
    check(
        text.leading_number,
        "string",
        [(" 80202-12", 80202), ("1" * 16, None), ("x1", None)],
    )


def test_path_parts(check):
    def split_path(path):
        return F.array(
            paths.parent_directory(path), paths.file_name(path), paths.file_stem(path)
        )

    cases = [
        ("a.b/c/d.v2.pdf", ["a.b/c/", "d.v2.pdf", "d"]),
        ("plain", ["", "plain", "plain"]),
    ]
    check(split_path, "string", cases)


def test_visible_text_decodes_entities_once_after_stripping_tags(check):
    cases = [
        ('<a title="1 > 0">Ca&#241;on</a> &amp; <B>Mills</B>', "Cañon & Mills"),
        ("&amp;lt; &#38;amp; &lt;b&gt; &quot;&apos;", "&lt; &amp; <b> \"'"),
        (" a&nbsp;\n\tb&#160;", "a b"),
        (
            "&#x1F600;&#X41;&#0065;&#xFEFF;",
            "\N{GRINNING FACE}AA\N{ZERO WIDTH NO-BREAK SPACE}",
        ),
        ("&#xD800;&#1114112;", "\N{REPLACEMENT CHARACTER}" * 2),
        ("R&D &copy; 1 < 2 &", "R&D &copy; 1 < 2 &"),
        ("", ""),
    ]
    check(markup.visible_text, "string", cases)
