"""Fuzz tests comparing the parsers with Python reference implementations on thousands of mutated synthetic inputs."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import functions as F

from bourselake.functions import csv_text, json_text, parsing
from bourselake.sources import feeds
from tests.support import tuples
from tests.test_broker_csv import records_of
from tests.test_feeds import (
    VALID_BODY,
    COMPANY_KEYS,
    NESTED_BODY,
    companies_of,
    make_company_body,
    make_entry_json,
    prices_of,
)


def mutate_texts(texts, fragments, count=5000):
    """Return distinct variants of the texts, made by randomly deleting characters or splicing in fragments."""
    rng, mutations = random.Random(5), set()
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *fragments])
                + text[position + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return sorted(mutations)


def assert_matches_reference(
    spark,
    texts,
    expression,
    reference,
    normalize=lambda value: value,
    prepare=lambda df: df,
):
    df = spark.createDataFrame(pa.table({"text": texts, "body": texts})).repartition(4)
    actual = tuples(prepare(df).select("text", expression))
    assert any(value is not None for _, value in actual)
    assert [
        (text, value)
        for text, value in actual
        if (value and normalize(value)) != reference(text)
    ] == []


def test_money_parsing_matches_reference(spark):
    def reference(text):
        if not set(text.strip(" ")) <= set("0123456789+-.eE"):
            return None
        try:
            value = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return value if abs(value) < 10**14 else None

    texts = mutate_texts(
        ["0", "-12.3456785", "0.0e15", "5e-7", "99999999999999.999999", "1e-9999"],
        "0059.eE+- ,\t_d",
    )
    assert_matches_reference(spark, texts, parsing.to_money("text"), reference)


def test_timestamp_parsing_matches_reference(spark):
    def reference(text):
        pattern = re.sub("[0-9]", "9", text.strip(" ")).replace("T", " ")
        if len(pattern) not in (
            10,
            19,
            21,
            22,
            23,
            24,
            25,
            26,
        ) or not "9999-99-99 99:99:99.999999".startswith(pattern):
            return None
        try:
            return datetime.fromisoformat(text.strip())
        except ValueError:
            return None

    texts = mutate_texts(
        ["2024-02-29", "1582-10-10T23:59:50", "0001-01-01 20:00:00.00005"],
        "0123469 T:-.Z+\n",
    )
    assert_matches_reference(spark, texts, parsing.to_timestamp("text"), reference)


def test_csv_parsing_matches_reference(spark):
    content = F.col("text")
    records = F.when(
        ~csv_text.has_unclosed_quote(content),
        F.transform(csv_text.split_records(content), csv_text.fields),
    )
    texts = mutate_texts(
        ['a,"b ""c""",\n\n"d\ne",f\n', '"",""\n,\n"x"'],
        ['"', '""', ",", "\n", " ", "y"],
    )
    assert_matches_reference(
        spark,
        texts + [text.replace("\n", "\r\n") for text in texts],
        records,
        records_of,
    )


JSON_FRAGMENTS = [*'{}[]",:0-.e \n\t\\/x', "null", "\0", "é", " "]
JSON_FRAGMENTS += ["[1.50]", '{"a":2e1}']
JSON_SUFFIXES = [
    "]",
    "}",
    "]}",
    '],"x":[1',
    '],"closed":true} <html>',
    ',{"seal":""}]',
    ",[1",
    "\x0b",
]


def test_price_response_decoding_matches_reference(spark):
    texts = mutate_texts([VALID_BODY, NESTED_BODY], JSON_FRAGMENTS) + [
        VALID_BODY + suffix
        for suffix in mutate_texts(JSON_SUFFIXES, JSON_FRAGMENTS, 300)
    ]
    reference = lambda text: prices_of({"body": text})
    normalize = lambda rows: [*map(list, tuples(rows))]
    assert_matches_reference(
        spark, texts, "entries", reference, normalize, feeds.decode_prices
    )


def test_company_page_decoding_matches_reference(spark):
    page = make_company_body(
        *[make_entry_json(COMPANY_KEYS, companyId=10, companyName="1.50", sectorId=-1)]
        * 2
    )
    texts = mutate_texts(
        [page, page.replace("1.50", '{"a":[1.50]}')], JSON_FRAGMENTS
    ) + [page + suffix for suffix in JSON_SUFFIXES]
    assert_matches_reference(
        spark,
        texts,
        "entries",
        lambda text: companies_of({"body": text}),
        tuples,
        feeds.decode_companies,
    )


def test_json_object_validation_matches_reference(spark):
    valid_json = '{"a":[1,{"b":"]}"}],"seal":null}'
    texts = mutate_texts(
        [valid_json, *[valid_json + suffix for suffix in JSON_SUFFIXES]], JSON_FRAGMENTS
    )
    is_valid_object = (
        json_text.is_single_object(F.col("text"))
        & json_text.parse_object(F.col("text"), "x int").isNotNull()
    )
    assert_matches_reference(
        spark,
        texts,
        is_valid_object,
        lambda text: isinstance(json_text.parse_json_lossless(text), dict),
    )
