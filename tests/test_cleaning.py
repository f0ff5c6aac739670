"""Value-level tests for the cleaning, masking and scoring expressions. All PII is synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from caudal.functions import cleaning, masking
from caudal.functions.measures import risk_score

FIFTH_OF_JANUARY = date(2024, 1, 5)

EXAMPLES = {
    cleaning.text: {
        "  a  b ": "a  b",
        "0": "0",
        "N / A": "N / A",
        "\tn/a": "\tn/a",
        **dict.fromkeys(
            [
                None,
                "",
                "  ",
                "n/a",
                " Na",
                "null",
                "None",
                "no disponible",
                "SIN_CORREO",
                "desconocido",
            ]
        ),
    },
    cleaning.amount: {
        **dict.fromkeys(
            ["1,234.50", "1234,5", "PEN 1,234.50", "1234.499"], Decimal("1234.50")
        ),
        **dict.fromkeys(["100", "S/ 100.00", "(100)", "100."], Decimal("100")),
        "1,234": Decimal("1234"),
        "1.234": Decimal("1.23"),
        "1e5": Decimal("15"),
        "0.005": Decimal("0.01"),
        "-.005": Decimal("-0.01"),
        **dict.fromkeys(
            [
                None,
                "abc",
                "1.234,56",
                "S/. 100.00",
                "-1,234.50",
                "100-",
                "1,234,56",
                "1" * 17,
            ]
        ),
        "1" + ",000" * 5000: None,
    },
    cleaning.calendar_date: {
        **dict.fromkeys(
            ["2024-01-05", "05/01/2024", "2024/01/05", "05-01-2024", " 2024-01-05 "],
            FIFTH_OF_JANUARY,
        ),
        "2024-02-29": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            [
                None,
                "2024-1-5",
                "12/31/2024",
                "2023-02-29",
                "2024-01-05T10:00:00",
                "20240105",
            ]
        ),
        **dict.fromkeys(["05/01-2024", "2024-01-05\n", "0000-01-01"]),
    },
    cleaning.phone: {
        **dict.fromkeys(
            ["987654321", "51987654321", "+51 987 654 321", "987-654-321"],
            "+51987654321",
        ),
        "+1 (555) 123": "+1555123",
        "5551234": "5551234",
        "512345678": "+512345678",
        "abc": "",
        "N/A": None,
    },
    cleaning.country: {
        " perú": "PE",
        "Brazil": "BR",
        "mx": "MX",
        "chl": "CHL",
        "Panamá": "PANAMÁ",
        "na": None,
    },
    cleaning.merchant_status: {
        "Active": "activo",
        "SUSPENDED": "suspendido",
        "inactive": "inactive",
        None: None,
    },
    cleaning.risk_level: {"ALTO": "alto", "Sin clasificar": None, "extremo": "extremo"},
    cleaning.segment: {
        "Estándar": "estandar",
        "STD": "estandar",
        "vip": "premium",
        "New": "nuevo",
        "oro": "oro",
    },
    masking.hide_all: {"Ana": "***MASKED***", "": "***MASKED***", None: None},
    masking.keep_domain: {
        "ab@c.example": "***@c.example",
        "a@b@c": "***@b",
        "x@": "***@",
        "noat": "***MASKED_EMAIL***",
        None: None,
    },
    masking.keep_last_digits: {
        "+51987654321": "******4321",
        "1234": "******1234",
        "123": "******",
        "": "******",
        None: None,
    },
}


def evaluate(spark, expression, inputs) -> dict:
    df = spark.createDataFrame([(text,) for text in inputs], "value string")
    return dict(df.select("value", expression(col("value"))).collect())


@pytest.mark.parametrize(
    "expression", EXAMPLES, ids=lambda expression: expression.__name__
)
def test_known_values(spark, expression):
    assert evaluate(spark, expression, EXAMPLES[expression]) == EXAMPLES[expression]


def test_date_parsing_matches_strptime_on_random_inputs(spark):
    def parse_date(text):
        for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%Y/%m/%d", "%d-%m-%Y"):
            try:
                parsed = datetime.strptime(text, date_format)
            except ValueError:
                continue
            if parsed.strftime(date_format) == text:
                return parsed.date()
        return None

    rng, inputs = random.Random(1), set()
    for _ in range(5000):
        parts = [
            str(rng.randrange(1896, 2104)),
            f"{rng.randrange(14):02}",
            f"{rng.randrange(33):0{rng.choice('122')}}",
        ]
        first, second, third = rng.sample(parts, 3)
        inputs.add(first + rng.choice("-/.") + second + rng.choice("-/") + third)
    assert evaluate(spark, cleaning.calendar_date, inputs) == {
        text: parse_date(text) for text in inputs
    }


def test_amounts_round_trip_in_all_supported_formats(spark):
    rng, expected = random.Random(2), {}
    for _ in range(1000):
        amount = Decimal(rng.randrange(10 ** rng.randrange(1, 19))).scaleb(-2)
        for text in (
            f"{amount:.2f}",
            f"$ {amount:,.2f}",
            f"{amount:.2f}".replace(".", ","),
        ):
            expected[text] = amount
    assert evaluate(spark, cleaning.amount, expected) == expected


def test_risk_score_sums_risk_level_decline_and_reversal_points(spark):
    cases = [
        ("alto", "rechazado", True, 100),
        ("medio", "aprobado", False, 35),
        (None, "rechazado", False, 50),
        ("bajo", "pendiente", True, 30),
        ("extremo", None, None, 25),
    ]
    df = spark.createDataFrame(
        cases, "risk_level string, status string, is_reverse boolean, expected int"
    )
    assert (
        df.filter(~risk_score(col("risk_level")).eqNullSafe(col("expected"))).collect()
        == []
    )
