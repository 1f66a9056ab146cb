"""Test column expressions on boundary and edge-case values."""

from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql.functions import array, col, lit, transform

from partyloom.functions import keys, text, times
from partyloom.functions.csv_fields import parse_field, split_raw_fields
from tests.support import collect_multiset, values


def assert_maps(spark, column_fn, expected: dict) -> None:
    df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert (
        dict(collect_multiset(df.select("value", column_fn(col("value")))).keys())
        == expected
    )


def test_reference_splits_at_first_colon(spark):
    assert_maps(
        spark,
        lambda reference: array(*keys.split_reference(reference).values()),
        {
            "G:A": ("G", "A"),
            "G:A:B": ("G", "A:B"),
            "G": ("G", ""),
            "G:": ("G", ""),
            ":A": ("", "A"),
            " \U0001f600 : A": (" \U0001f600 ", " A"),
            "": ("", ""),
            None: (None, None),
        },
    )


def test_party_key_requires_positive_int32_id_and_preserves_formatting(spark):
    valid_ids = ["1", "+7", "007", "1.9", "5.", "2147483647", "0" * 40 + "1"]
    invalid_ids = [
        "0",
        "0.9",
        "-1",
        "2147483648",
        " 1",
        "1 ",
        "1\n",
        ".5",
        "1e3",
        "x",
        "٣",
        "",
    ]
    expected = (
        {org_id: f"C~{org_id}" for org_id in valid_ids}
        | dict.fromkeys(invalid_ids)
        | {None: ""}
    )
    assert_maps(spark, lambda org_id: keys.party_key(lit("C"), org_id), expected)


def test_owner_classes_compare_as_strings(spark):
    expected = dict.fromkeys(["00", "1", "abc", "NULL"], True) | dict.fromkeys(
        ["0", "-1", " 1", "", None], False
    )
    assert_maps(
        spark, lambda org_class: keys.is_owned(keys.owner_class(org_class)), expected
    )


def test_parses_only_the_three_supported_timestamp_formats(spark):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        "2023-09-24 02:30:00": datetime(2023, 9, 24, 2, 30),
        "1800-01-01 23:59:59.999": datetime(1800, 1, 1, 23, 59, 59, 999_000),
    }
    invalid = [
        "2021-02-29",
        "2021-1-5",
        "2021",
        " 2021-01-05",
        "2021-01-05\n",
        "2021-01-05T00:00:00",
        "NULL",
        None,
    ]
    invalid += [
        "2021-01-05 24:00:00",
        "2021-01-05 10:00",
        "2021-01-05 10:00:00.5",
        "2021-01-05 10:00:00Z",
    ]
    assert_maps(spark, times.parse_timestamp, valid | dict.fromkeys(invalid))
    assert_maps(
        spark,
        times.parse_date,
        {key: value.date() for key, value in valid.items()} | dict.fromkeys(invalid),
    )


def test_missing_bounds_are_open_ended_and_unparseable_bounds_are_null(spark):
    expected = {
        "NULL": datetime(2100, 1, 1),
        None: datetime(2100, 1, 1),
        "null": None,
        "": None,
    }
    assert_maps(
        spark, lambda bound: times.parse_window_bound(bound, times.OPEN_TO), expected
    )


def test_date_conversion_uses_utc(spark):
    expected = {
        "2024-01-15 23:59:59.999": date(2024, 1, 15),
        "1969-12-31 23:59:59.999": date(1969, 12, 31),
    }
    assert_maps(
        spark,
        lambda timestamp: times.to_utc_date(times.parse_timestamp(timestamp)),
        expected,
    )


def test_timestamp_literal_defaults_to_utc_and_current_time(spark):
    noon = datetime(2024, 1, 15, 12)
    offset_time = datetime(2024, 1, 15, 7, tzinfo=timezone(timedelta(hours=-5)))
    before = datetime.now(UTC).replace(tzinfo=None)
    ((naive, aware, now),) = collect_multiset(
        spark.range(1).select(
            times.timestamp_literal(noon),
            times.timestamp_literal(offset_time),
            times.timestamp_literal(),
        )
    )
    assert naive == aware == noon
    assert before <= now <= datetime.now(UTC).replace(tzinfo=None)


def test_name_normalization_only_affects_ascii_case_spaces_and_tabs(spark):
    expected = {
        " Acme \t co\t": "ACME CO",
        "a\tb": "A B",
        "straße é": "STRAßE é",
        "a\nb": "A\nB",
        "NULL\n": "NULL\n",
    }
    assert_maps(
        spark,
        text.normalize_name,
        expected | dict.fromkeys([" null ", " \t", "", None]),
    )


def test_tax_id_normalization_keeps_digits_and_maps_placeholders_to_null(spark):
    assert_maps(
        spark,
        text.normalize_tax_id,
        {"012-3 x": "0123"} | dict.fromkeys(["000-00", "PENDING", "٣", "", None]),
    )


def test_lookup_key_normalization_ignores_blanks_case_and_leading_zeros(spark):
    assert_maps(
        spark,
        text.normalize_lookup_key,
        {" 0 0\t7a0": "7A0", "gp001": "GP001", "000": "", "é": "é"},
    )


def test_csv_lines_split_at_commas_outside_quotes(spark):
    long_value = 'x,"' * 50_000
    assert_maps(
        spark,
        lambda line: transform(split_raw_fields(line), parse_field),
        {
            "a,, b ,": ("a", None, " b ", None),
            '"a,b","",NULL,': ("a,b", None, "NULL", None),
            r',"say \"hi\", twice","\""': (None, 'say "hi", twice', '"'),
            r'"tail\\",5" disk': ("tail\\", '5" disk'),
            '"' + long_value.replace('"', '\\"') + '",z': (long_value, "z"),
        },
    )
