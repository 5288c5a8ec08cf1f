"""Test column expressions against their plain Python equivalents."""

import random
import unicodedata
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mostrador.functions import dates, money, specs, text
from mostrador.functions.draws import DeterministicRandom
from tests import odd_shop, plain_documents
from tests.helpers import column


def evaluate_expression(spark, values, build_expr):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return column(df.select(build_expr(F.col("value")).alias("result")), "result")


def corrupt_json(json_str, rng):
    """Corrupt a synthetic JSON string at a random position by truncating it, deleting a character or inserting one."""
    pos = rng.randrange(len(json_str) + 1)
    return rng.choice(
        [
            json_str[:pos],
            json_str[:pos] + json_str[pos + 1 :],
            json_str[:pos] + rng.choice('"\\{}[],:0-e.| \n') + json_str[pos:],
        ]
    )


def test_json_parsing_matches_standard_library(spark):
    rng = random.Random(4)
    base_inputs = [
        row["specs"] for row in odd_shop.tables()["catalogo"] if row["specs"]
    ]
    edge_cases = [
        '{"a":1},{"end":true}]',
        '1,"end"]',
        '{"a":{"a":1,"b":[{"c":"}","c":null},[]],"a":{"x:":"\\":","":{},"x:":true}},"b":[{"k":1},{"k":2}]}',
        "{1:2}",
        '{"a":01}',
        '{"a":"\\x}',
        '{"a":"x\n}',
        '{"a":"' + "\\n" * 50_000 + '"}',
    ]
    inputs = (
        base_inputs
        + edge_cases
        + [corrupt_json(json_str, rng) for json_str in base_inputs * 20]
    )

    def parse_with_python(json_str):
        outcome = plain_documents.get_load_outcome(json_str)
        return dict(
            valid=outcome != "malformed",
            json=(
                plain_documents.compact(plain_documents.load(json_str))
                if outcome == "loaded"
                else None
            ),
        )

    def parse_with_spark(json_col):
        return F.struct(
            specs.is_valid_json(json_col).alias("valid"),
            specs.to_json(specs.parse_object(json_col)).alias("json"),
        )

    results = dict(zip(inputs, evaluate_expression(spark, inputs, parse_with_spark)))
    assert {
        json_str: result
        for json_str, result in results.items()
        if result != parse_with_python(json_str)
    } == {}


def test_duplicate_nested_keys_keep_last_value(spark):
    inputs = [
        '{"k":{"a":1,"a":2}}',
        '{"k":[{"a":1,"b":2,"\\u0061":[3]}]}',
        '{"k":"{\\"a\\":1,\\"a\\":2}"}',
    ]
    expected = ['{"a":2}', '[{"a":[3],"b":2}]', '{"a":1,"a":2}']
    assert (
        evaluate_expression(
            spark, inputs, lambda json_col: specs.text(specs.parse(json_col)["k"])
        )
        == expected
    )


@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        (
            "int",
            {
                "16.0000000000000000001": None,
                "1e-400": None,
                "1.60e1": 16,
                "1600E-2": 16,
                "-0.0e-7": 0,
            },
        ),
        (
            "int",
            {
                "1605e-2": None,
                "2147483647.0": 2147483647,
                "2147483648": None,
                "1e+400": None,
                "100": 100,
            },
        ),
        (
            "decimal(4,1)",
            {
                "15.649999999999999999": Decimal("15.6"),
                "-15.65": Decimal("-15.7"),
                "999.95": None,
            },
        ),
        (
            "decimal(4,1)",
            {
                "1e-999999999": 0,
                "1e999999999": None,
                "0e999": 0,
                "156e-1": Decimal("15.6"),
            },
        ),
    ],
)
def test_numeric_casts_use_exact_literal_value(spark, sql_type, expected):
    inputs = [f'{{"k":{literal}}}' for literal in expected]
    actual = evaluate_expression(
        spark,
        inputs,
        lambda json_col: specs.cast_token(specs.parse(json_col)["k"], sql_type),
    )
    assert actual == list(expected.values())


def test_tokenization_lowercases_and_strips_combining_marks(spark):
    def tokenize_with_python(value):
        base_chars = [
            char
            for char in unicodedata.normalize("NFD", value.lower())
            if unicodedata.category(char)[0] != "M"
        ]
        return [
            "".join(chars)
            for is_word, chars in groupby(
                base_chars, lambda char: char.isalpha() or char.isdecimal()
            )
            if is_word
        ]

    inputs = [
        "ÑANDÚ_pingüino",
        "inalámbrico x²",
        "İSTANBUL ΟΔΌΣ",
        "한국어 ٣ ﬁn 😀",
        "हिन्दी",
        "",
    ]
    assert evaluate_expression(spark, [*inputs, None], text.words) == [
        *map(tokenize_with_python, inputs),
        None,
    ]


def test_stemming_keeps_at_least_three_characters(spark):
    stems = {
        "teclados": "teclad",
        "usos": "uso",
        "dos": "dos",
        "os": "os",
        "classe": "class",
        "aereas": "aere",
        "gass": "gas",
    }
    assert evaluate_expression(spark, [" de ".join(stems)], text.terms) == [
        list(stems.values())
    ]


def test_trigrams_use_code_points_and_do_not_span_rows():
    encoded = text.trigrams(pa.array(["a😀b\n", "ab", None, "", "cde"])).to_pylist()
    decoded = [
        [
            "".join(chr(code >> shift & 0x1FFFFF) for shift in (42, 21, 0))
            for code in codes
        ]
        for codes in encoded
    ]
    assert decoded == [["a😀b", "😀b\n"], [], [], [], ["cde"]]


def test_exact_mean_avoids_double_rounding(spark):
    half_count = 1_000_000
    totals_df = spark.range(2 * half_count + 1).select(
        F.when(F.col("id") < half_count, 0.01)
        .otherwise(0)
        .cast(money.MONEY_TYPE)
        .alias("total")
    )
    assert totals_df.agg(
        F.round(money.exact_mean("total"), 2), F.round(F.avg("total"), 2)
    ).first() == (0, Decimal("0.01"))


def test_discount_rounds_half_up_and_validates_percentage(spark):
    price = F.lit(Decimal("0.10"))
    prices_df = spark.range(1).select(
        *(money.apply_discount(price, pct) for pct in (0, 15, 100))
    )
    assert prices_df.first() == (Decimal("0.10"), Decimal("0.09"), 0)
    with pytest.raises(ValueError, match="between 0 and 100"):
        money.apply_discount(price, Decimal(150))


def test_full_days_between_counts_24_hour_periods_truncated_toward_zero(spark):
    start_times = [
        "2025-12-31 12:00:00",
        "2025-12-31 12:00:00.000001",
        "2026-01-03 11:00:00",
        "2025-09-01 12:00:00",
    ]
    now = dates.moment(datetime(2026, 1, 1, 12))
    assert evaluate_expression(
        spark,
        start_times,
        lambda start: dates.full_days_between(start.cast("timestamp_ntz"), now),
    ) == [1, 0, -1, 122]


def test_weighted_sampling_follows_weights_regardless_of_partitioning(spark):
    choice_col = (
        DeterministicRandom(1, "id").weighted("side", {"a": 10, "b": 90}).alias("side")
    )
    single_partition, multi_partition = (
        column(
            spark.range(0, 20_000, numPartitions=num_partitions).select(choice_col),
            "side",
        )
        for num_partitions in (1, 7)
    )
    assert single_partition == multi_partition
    assert Counter(single_partition)["a"] == pytest.approx(2000, rel=0.1)
