"""Fuzz the text, number and JSON parsers against Python reference implementations."""

import json
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from routehealth.functions.text import as_integer, as_number, as_signal, trimmed
from routehealth.operators.locations import GEO_RESPONSE_KEYS, get_latest_locations
from routehealth.operators.traces import extract_target_host
from routehealth.schemas import GEO_RESPONSE_SCHEMA, LOCATION_FIELDS
from tests.helpers import NOON, make_df, tuples

WHITESPACE = " \t\r\n\v\f"


def generate_mutations(text, count):
    """Return `count` distinct variants of `text` with random insertions, deletions or substitutions."""
    rng = random.Random(0)
    tokens = [*'"\\{}[],:-+.eE019 \n\t', "", "", "true", "null", "\\u0041", "é"]
    mutations = set()
    while len(mutations) < count:
        mutated = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos] + rng.choice(tokens) + mutated[pos + rng.randrange(2) :]
            )
        mutations.add(mutated)
    return sorted(mutations)


def try_parse_json(text, **kwargs):
    try:
        return json.loads(text, **kwargs)
    except ValueError:
        return None


def test_number_parsing_matches_python(spark):
    rng = random.Random(0)
    alphabet = "0011459" * 3 + "+-..eE \nf_٣"
    texts = sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(20_000)}
    )

    def parse_expected(text):
        if not re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text, re.ASCII | re.IGNORECASE
        ):
            return None, None, None
        number = float(text)
        is_integer = text.lstrip("+-").isdigit() and -(2**31) <= number < 2**31
        fits_decimal = abs(number) < 99_999_999.99995
        return (
            int(text) if is_integer else None,
            number if math.isfinite(number) else None,
            (
                Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                if fits_decimal
                else None
            ),
        )

    parsed_columns = [
        parse(F.col("text")) for parse in (trimmed, as_integer, as_number, as_signal)
    ]
    result = tuples(
        make_df(spark, [(text,) for text in texts], "text string"),
        "text",
        *parsed_columns,
    )
    assert result == [
        (text, text.strip(WHITESPACE), *parse_expected(text)) for text in texts
    ]


def test_host_extraction_matches_python(spark):
    texts = generate_mutations(
        '{"n": [1.5, "x"], "hosts": [{"host": "a"}, {"host": 7}]}', 10_000
    )

    def parse_expected(text):
        match try_parse_json(text):
            case {"hosts": [{"host": str(host)}, *_]} if host:
                return host
        return None

    requests_df = make_df(spark, [(text,) for text in texts], "request_json string")
    assert tuples(extract_target_host(requests_df)) == [
        (text, parse_expected(text)) for text in texts
    ]


def test_location_parsing_matches_python(spark):
    body = json.dumps(
        dict(
            zip([*GEO_RESPONSE_KEYS, "zip"], ["a", "", 'b"', -10.5, 0, "1", " c", [2]])
        )
    )
    texts = generate_mutations(body, 10_000)

    def parse_expected(text):
        response = try_parse_json(text, parse_int=str, parse_float=str)
        values = (
            [response.get(key) for key in GEO_RESPONSE_KEYS]
            if isinstance(response, dict)
            else [None]
        )
        if all(isinstance(value, str) for value in values):
            return True, *[value.strip(WHITESPACE) for value in values]
        return False, *[""] * len(GEO_RESPONSE_KEYS)

    responses_df = make_df(
        spark, [(text, NOON, text) for text in texts], GEO_RESPONSE_SCHEMA
    )
    result = tuples(
        get_latest_locations(responses_df), "ip", "located", *LOCATION_FIELDS
    )
    assert result == [(text, *parse_expected(text)) for text in texts]
