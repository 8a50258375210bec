"""Tests for column functions. All inputs are synthetic, and some are deliberately malformed."""

import time
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.building import create_df, utc
from tests.comparing import assert_same_rows
from textwarden.functions import html
from textwarden.functions.entities import decode_entities
from textwarden.functions.html import Selector
from textwarden.functions.payloads import parse_json, parse_text_records
from textwarden.functions.ratios import rounded_ratio
from textwarden.functions.text import fingerprint, has_whole_word, words
from textwarden.functions.times import (
    from_epoch_seconds,
    parse_iso_time,
    utc_date,
    utc_week_start,
)
from textwarden.schemas import LONG, STRING, STRINGS, struct

VALUE_COLUMN = "value"


def assert_expression_results(
    spark, expression: Column, cases: dict, data_type: str = "string"
) -> None:
    input_df = create_df(
        spark, f"{VALUE_COLUMN} {data_type}", [(value,) for value in cases]
    )
    assert_same_rows(
        input_df.select(VALUE_COLUMN, expression.alias("result")), cases.items()
    )


def test_parses_iso_timestamps(spark):
    expected = utc("2025-03-01T10:00")
    valid = (
        "T10:00:00",
        "T10:00",
        "T10:00:00Z",
        "T12:00:00+02:00",
        "T04:30-0530",
        "T11:00+01",
    )
    invalid = (
        "",
        "T25:00:00",
        "T10:00:00 UTC",
        "T10:00:00Z ",
        " 10:00:00",
        "T10:00:00+99:00",
    )
    cases = {f"2025-03-01{suffix}": expected for suffix in valid}
    cases |= {f"2025-03-01{suffix}": None for suffix in invalid}
    cases |= {"2025-03-01T10:00:00.1234569Z": expected.replace(microsecond=123456)}
    assert_expression_results(
        spark,
        parse_iso_time(VALUE_COLUMN),
        cases | {"2025-02-29T10:00:00": None, None: None},
    )


def test_converts_epoch_seconds_to_timestamps(spark):
    cases = {
        1740823200.25: utc("2025-03-01T10:00:00.25"),
        1740823199.9999998: utc("2025-03-01T10:00"),
        -0.5: utc("1969-12-31T23:59:59.5"),
        1e18: None,
        None: None,
    }
    assert_expression_results(
        spark, from_epoch_seconds(F.col(VALUE_COLUMN)), cases, "double"
    )


def test_date_and_week_start_use_utc(spark):
    cases = {
        utc("2025-03-02T23:59:59.999999"): (date(2025, 3, 2), date(2025, 2, 24)),
        utc("2025-03-03T00:00"): (date(2025, 3, 3), date(2025, 3, 3)),
        utc("1969-12-31T23:59:59.999999"): (date(1969, 12, 31), date(1969, 12, 29)),
    }
    assert_expression_results(
        spark,
        F.array(utc_date(VALUE_COLUMN), utc_week_start(VALUE_COLUMN)),
        cases,
        "timestamp",
    )


def test_parse_json_returns_null_for_malformed_input(spark):
    malformed = (
        '[{"n": 1}',
        '[{"n": 1}]]',
        '[{"n": 1}] x',
        '{"n": 1}',
        "[{'n': 1}]",
        '[{"n": "x"}]',
    )
    cases = {' [{"n": 1, "other": {}},\n {}] ': [(1,), (None,)], "[]": []}
    cases |= dict.fromkeys(
        (*malformed, '[{"n": 1},]', '[], "more": 1', "[], []", "", None)
    )
    assert_expression_results(
        spark, parse_json(VALUE_COLUMN, ArrayType(struct(n=LONG))), cases
    )


def test_parse_json_rejects_envelope_injection(spark):
    payloads = (
        '[]],"x":[1',
        '[]],"x":[[]',
        '[]],"body":[[]',
        "[]]}} ",
        '[]]},"x":{"body":[[]',
    )
    assert_expression_results(
        spark,
        parse_json(VALUE_COLUMN, ArrayType(struct(n=LONG))),
        dict.fromkeys(payloads),
    )


def test_parse_text_records_rejects_type_mismatches(spark):
    valid = '[{"a": "1", "b": ["{}", null], "c": 1}, {"a": null}]'
    cases = {valid: [("1", ["{}", None]), (None, None)]}
    invalid = (
        '{"a": {"k": 1}}',
        '{"a": 1}',
        '{"a": true}',
        '{"b": [1]}',
        '{"b": "x"}',
        "null",
    )
    cases |= dict.fromkeys(f"[{item}]" for item in invalid)
    assert_expression_results(
        spark, parse_text_records(VALUE_COLUMN, struct(a=STRING, b=STRINGS)), cases
    )


def test_ratios_round_half_up(spark):
    def expected_ratio(part: int, whole: int) -> float:
        return float((Decimal(part) / whole).quantize(Decimal("0.001"), ROUND_HALF_UP))

    pairs = [
        (part, whole) for whole in (*range(1, 90), 2000) for part in range(whole + 1)
    ]
    ratio = rounded_ratio(F.col("part"), F.col("whole"))
    ratios_df = create_df(spark, "part long, whole long", pairs).withColumn(
        "ratio", ratio
    )
    assert_same_rows(ratios_df, [(*pair, expected_ratio(*pair)) for pair in pairs])


def test_splits_text_into_lowercase_tokens(spark):
    cases = {"Don't_stop—ЖУК\xa042🐍𝐀x": ["don", "t", "stop", "жук", "42", "𝐀x"]}
    assert_expression_results(
        spark, words(VALUE_COLUMN), cases | {" .": [], None: None}
    )


def test_matches_whole_words_only(spark):
    cases = dict.fromkeys(("c++", "(c++)", "c++x _c++"), True)
    cases |= dict.fromkeys(("c++x", "𝐀c++", "cc"), False)
    assert_expression_results(spark, has_whole_word(VALUE_COLUMN, F.lit("c++")), cases)


def test_fingerprint_distinguishes_null_from_empty(spark):
    rows = [
        (text, tags) for text in (None, "", "null") for tags in (None, [], [None], [""])
    ]
    input_df = create_df(spark, "text string, tags array<string>", rows * 2)
    assert input_df.select(fingerprint("text", "tags")).distinct().count() == len(rows)


def test_entity_decoding_follows_html5_rules(spark):
    texts = (
        " ".join(f"&{name}" for name in html5),
        "&amp;lt; &#38;#38; && &; &nope; &copyright a&b &",
        "&#65 &#x1F40D; &#X41; &#0; &#150; &#xD800; &#99999999999; &#; &#xZ; &#xFEFF;",
    )
    assert_expression_results(
        spark,
        decode_entities(F.col(VALUE_COLUMN)),
        {text: unescape(text) for text in texts},
    )


def test_selectors_follow_css_semantics(spark):
    cases = {
        '<div class="b x a">one<div>two</div>three</div>four': "onetwothree",
        "<DIV CLASS='a b' title='>'>one</DIV>": "one",
        '<div class="a">no</div><div class="a b-c">no</div><divx class="a b">no</divx>': None,
        """<div title='class="a b"' data-class="a b">no</div>""": None,
        '<!-- <div class="a b">no</div> --><script><div class="a b">no</div></script>': None,
        '<div class="a b">a < b<style>p {}</div></style>\x01\x02</div>': "a < b\x01\x02",
        "no markup": None,
        None: None,
    }
    element = html.first(
        html.mark_tags(VALUE_COLUMN), Selector("div", classes=("a", "b"))
    )
    assert_expression_results(spark, html.text(element), cases)


def test_extracts_attribute_values(spark):
    cases = {
        '<a href="/x?a=1&amp;b=2&copy=3">': "/x?a=1&b=2&copy=3",
        "<a data-href=no HREF = '/it\"s' href=second>": '/it"s',
        "<a href=/bare/>": "/bare/",
        "<a href>": "",
        '<a title="href=no">': None,
    }
    link = html.find_first_tag(html.mark_tags(VALUE_COLUMN), Selector("a"))
    assert_expression_results(spark, html.attribute(link, "href"), cases)


def test_long_deeply_nested_page_is_fully_parsed(spark):
    page = (
        "<div id=x>"
        + "<div>" * 3_000
        + "</div>" * 3_000
        + "<p>a &amp; b</p>" * 5_000
        + "</div>"
    )
    body = html.first(
        html.mark_tags(VALUE_COLUMN), Selector("div", attributes={"id": "x"})
    )
    texts = F.array(
        html.join_child_text_lines(body),
        html.join_text_lines(html.find_paragraphs(body)),
    )
    assert_expression_results(
        spark, texts, {page: ("\n" + "a & b\n" * 5_000, "a & b\n" * 5_000)}
    )


def test_nested_and_unclosed_elements_are_returned_in_document_order(spark):
    cases = {
        "<div>a<div>b</div><div>c</div></div>no<div>d</div>": ["abc", "b", "c", "d"],
        "</div><div>a<div>b</div>c": ["abc", "b"],
        "<p>none</p>": [],
    }
    elements = html.elements(html.mark_tags(VALUE_COLUMN), Selector("div"))
    assert_expression_results(spark, F.transform(elements, html.text), cases)


def test_parse_time_scales_linearly_with_page_length(spark):
    def measure_parse_seconds(num_blocks: int) -> float:
        start_time = time.perf_counter()
        page = F.concat(
            F.lit("<main>"), F.repeat(F.lit("<div>a</div>"), F.col("id").cast("int"))
        )
        markup = html.mark_tags(page)
        sizes = F.length(html.join_child_text_lines(markup)), F.size(
            html.elements(markup, Selector("div"))
        )
        assert spark.range(num_blocks, num_blocks + 1).select(*sizes).first() == (
            2 * num_blocks,
            num_blocks,
        )
        return time.perf_counter() - start_time

    baseline_seconds = measure_parse_seconds(5_000)
    assert measure_parse_seconds(80_000) < 16 * baseline_seconds
