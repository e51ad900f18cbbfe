from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from ordermart.functions import csv_fields, dates, repairs, text
from tests.builders import table


def evaluate(spark, expression, inputs, data_type="string"):
    rows = (
        table(spark, f"n int, x {data_type}", enumerate(inputs))
        .select("n", expression)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def assert_maps(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_null_if_missing_matches_exact_tokens_only(spark):
    unchanged = {value: value for value in ["na", " NA", "NAN", "none", " ", "0"]}
    assert_maps(
        spark, text.null_if_missing("x"), dict.fromkeys(text.MISSING_TOKENS) | unchanged
    )


def test_null_if_missing_accepts_custom_tokens(spark):
    cases = {"NA": "NA", "it's": None, "\\N": None}
    assert_maps(spark, text.null_if_missing("x", ["it's", "\\N"]), cases)


def test_to_number_parses_only_plain_decimals_below_one_billion(spark):
    valid = {"-3": -3, ".5": 0.5, "5.": 5, " +1.2E+01 ": 12, "999999999.5": 999999999.5}
    invalid = ["12,50", "$4", "9.10-", "5 EA", "10%", "NAN", "inf", "1e9"]
    invalid += ["5d", "5\n", "٣", ".", None]
    assert_maps(spark, text.to_number("x"), valid | dict.fromkeys(invalid))


def test_to_timestamp_parses_only_valid_iso_dates_in_range(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid = [
        "2023-02-29",
        "1677-12-31",
        "2262-01-01",
        "2024-1-5",
        "2024-01-05T10:00:00",
    ]
    invalid += [
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024-01-05\n",
        "31.01.2024",
        None,
    ]
    assert_maps(spark, text.to_timestamp("x"), valid | dict.fromkeys(invalid))


def test_normalize_company_name_ignores_case_and_punctuation_but_keeps_accents(spark):
    cases = {" ÅKME,  Ltd.": "åkmeltd", "Un known": None, " .": None, "N/A": None}
    assert_maps(spark, text.normalize_company_name("x"), cases)


def test_standardize_status_maps_only_known_spellings(spark):
    unchanged = {value: value for value in ["DELIVERED", "pending", "Delivered ", None]}
    assert_maps(
        spark,
        repairs.standardize_status(col("x")),
        repairs.STATUS_SPELLINGS | unchanged,
    )


def test_quantities_truncate_toward_zero_and_default_to_one(spark):
    cases = {2.75: 2, -1.5: -1, 0.0: 0, None: 1}
    assert_maps(spark, repairs.default_quantity(col("x")), cases, "double")


def test_default_material_desc_fills_nulls_only_when_enabled(spark):
    label = repairs.UNKNOWN_MATERIAL
    assert_maps(
        spark,
        repairs.default_material_desc(col("x")),
        {"": label, None: None, "a": "a"},
    )
    assert_maps(
        spark, repairs.default_material_desc(col("x"), True), {None: label, "a": "a"}
    )


def test_round_hundredths_matches_numpy(spark):
    amounts = [0.125, 1.015, 0.545, -0.004, *(n / 1000 for n in range(5, 9000, 10))]
    rounded = evaluate(spark, repairs.round_hundredths(col("x")), amounts, "double")
    assert rounded[:3] == [0.12, 1.01, 0.55]
    assert rounded == list(np.round(amounts, 2))


@pytest.mark.usefixtures("as_if_large")
def test_durations_ignore_date_boundaries_and_daylight_saving(spark):
    intervals = [
        (datetime(2023, 1, 1, 23), datetime(2023, 1, 2, 1)),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 13, 2, 30)),
    ]
    durations_df = table(spark, "a timestamp_ntz, b timestamp_ntz", intervals).select(
        dates.date_key("a"),
        dates.whole_days_between("a", "b"),
        dates.hours_between(col("a"), col("b")),
    )
    assert sorted(durations_df.collect()) == [(20230101, 0, 2.0), (20230312, 1, 24.0)]


def test_csv_parsing_follows_quoting_rules(spark):
    long_text = 'x", ' * 50_000
    cases = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        'a"b, "c",\\': ['a"b', ' "c"', "\\"],
        '"",""""': ["", '"'],
        '"' + long_text.replace('"', '""') + '"': [long_text],
        '"a"b': None,
        '"a" ,b': None,
        'a,"b': None,
        '"a\\"b"': None,
    }
    assert_maps(spark, csv_fields.unquote_fields(csv_fields.split_fields("x")), cases)
