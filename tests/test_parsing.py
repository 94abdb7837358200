from pyspark.sql import functions as F

from txnrisk.functions.parsing import (
    parse_amount_text,
    parse_date_text,
    parse_label_text,
    parse_timestamp_text,
)
from txnrisk.functions.rounding import half_up_ratio


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_amount_text(spark):
    # made-up malformed amounts for the test
    values = ["150.50", " 25.58 ", "-5", "0.00", "1,234.56", "n/a", "", None, "1e5", ".5", "5."]
    got = _one(spark, parse_amount_text("v"), values)
    assert got == [150.5, 25.58, -5.0, 0.0, None, None, None, None, None, None, None]


def test_nan_amount(spark):
    (got,) = _one(spark, parse_amount_text("v"), ["NaN"])
    assert got != got


def test_label_text_truncates(spark):
    got = _one(spark, parse_label_text("v"), ["0", "1", "1.0", "0.9", None, "yes"])
    assert got == [0, 1, 1, 0, None, None]


def test_timestamp_text_is_strict(spark):
    # made-up malformed times for the test
    values = [
        "2024-03-15 23:45:00",
        "15/03/2024 10:30:00",
        "",
        "2024-02-30 10:00:00",
        "2024-03-15 24:00:00",
        "2024-03-15 10:30:60",
        " 2024-03-15 10:30:00",
        None,
    ]
    got = _one(spark, F.date_format(parse_timestamp_text("v"), "yyyy-MM-dd HH:mm:ss"), values)
    assert got == ["2024-03-15 23:45:00", None, None, None, None, None, None, None]


def test_date_text_is_strict(spark):
    got = _one(spark, parse_date_text("v").cast("string"), ["2024-02-29", "2023-02-29", "2024/01/01", None])
    assert got == ["2024-02-29", None, None, None]


def test_half_up_ratio_rounds_ties_up(spark):
    df = spark.createDataFrame([(1005, 1000), (1004, 1000), (-1005, 1000), (2, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n", "d", 2)).collect()]
    assert got == [1.01, 1.0, -1.01, 0.67, None]
