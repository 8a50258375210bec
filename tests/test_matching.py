"""Test both matching methods against brute-force substring search, using synthetic data."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward import LEXICON
from tests.building import create_df, make_lexicon_rows, read_rows, table
from tests.comparing import assert_same_rows, get_physical_plan
from textwarden.operators import anchor_join
from textwarden.operators.matching import BroadcastLimits, Matcher
from textwarden.plans.enrichment.disguises import find_obfuscated_matches
from textwarden.plans.enrichment.occurrences import extract_snippets
from textwarden.sources.inputs import InputTables

MATCH_METHODS = {"automaton": BroadcastLimits(), "join": BroadcastLimits(entries=0)}
parametrize_match_methods = pytest.mark.parametrize(
    "limits", MATCH_METHODS.values(), ids=MATCH_METHODS
)


def create_texts_df(spark, texts):
    return create_df(spark, "id int, content string", list(enumerate(texts)))


@parametrize_match_methods
@pytest.mark.parametrize("size", [60, 1_500], ids=["screened", "too large to screen"])
def test_annotates_random_texts_in_lexicon_order(spark, limits, size):
    # A small alphabet produces many overlaps. It includes letters with irregular case mappings.
    rng = random.Random(size)
    alphabet = "aAbB .*\nİiıIΣσςßẞK\N{KELVIN SIGN}ǅ🐍"

    def random_text(max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    texts = [random_text(60) for _ in range(120)]
    patterns = [random_text(5) for _ in range(size)] + [
        text[2:22] for text in texts[:20]
    ]
    entries = [
        (rng.choice("xy"), pattern, rng.choice(("low", None))) for pattern in patterns
    ]
    lexicon = make_lexicon_rows(*entries)
    schema = "position int, category string, pattern string, severity string"
    lexicon_df = create_df(
        spark, schema, [(i, *entry) for i, entry in enumerate(entries)]
    )

    matcher = Matcher(lexicon_df, order_by="position", limits=limits)
    result_df = matcher.annotate(create_texts_df(spark, [*texts, None])).drop("id")
    assert_same_rows(
        result_df,
        [(text, brute_force.matches(text, lexicon)) for text in [*texts, None]],
    )


@parametrize_match_methods
def test_match_deduplicates_entries_and_can_keep_benign_rows(spark, awkward, limits):
    expected = [
        (row["id"], *match)
        for row in read_rows(awkward, "text_table")
        for match in set(brute_force.matches(row["content"], LEXICON))
        or [(None, None, None)]
    ]
    inputs = InputTables(spark, awkward)
    matcher = Matcher(inputs.read("threat_mapping"), limits=limits)
    result_df = matcher.match(
        inputs.read("text_table").select("id", "content"), keep_benign=True
    )
    assert_same_rows(result_df.drop("content"), expected)


@parametrize_match_methods
def test_finds_keyword_at_end_of_long_text(spark, limits):
    matcher = Matcher(table(spark, "threat_mapping", LEXICON), limits=limits)
    result_df = matcher.with_keywords(
        create_texts_df(spark, ["filler " * 50_000 + "C++"])
    )
    assert result_df.first().keywords == ["c++"]


def test_both_methods_lowercase_consistently_with_spark(spark):
    uncased_categories = "Cs", "Lo"
    chars = [
        char
        for char in map(chr, range(0x1F000))
        if unicodedata.category(char) not in uncased_categories
    ]
    lowercased_df = create_texts_df(spark, chars).select(
        "content", F.lower("content").alias("pattern")
    )
    cased_rows = lowercased_df.where(F.col("content") != F.col("pattern")).collect()
    lexicon_df = table(
        spark,
        "threat_mapping",
        make_lexicon_rows(*(("x", row.pattern) for row in cased_rows)),
    )
    texts_df = create_texts_df(spark, [row.content for row in cased_rows])
    automaton_matches, join_matches = (
        set(
            Matcher(lexicon_df, limits=limits)
            .match(texts_df)
            .select("content", "keyword")
            .collect()
        )
        for limits in MATCH_METHODS.values()
    )
    assert automaton_matches == join_matches >= set(cased_rows)
    assert extract_snippets(texts_df, Matcher(lexicon_df)).count() == len(join_matches)


def test_extract_snippets_handles_invalid_utf8(spark):
    binary_df = create_df(spark, "id int, content binary", [(1, b"\xff GRAB\xc3")])
    documents_df = binary_df.withColumn("content", F.col("content").cast("string"))
    matcher = Matcher(
        table(spark, "threat_mapping", make_lexicon_rows(("theft", "grab", "low")))
    )
    assert_same_rows(
        extract_snippets(documents_df, matcher),
        [(1, "grab", 1, 3, "\ufffd GRAB\ufffd")],
    )


def test_join_matches_space_delimited_patterns(spark):
    rng = random.Random(2)

    def random_phrase(max_words: int) -> str:
        return " ".join(
            ["", *rng.choices(("a", "A", "ab", "é"), k=rng.randint(1, max_words)), ""]
        )

    texts = [*(random_phrase(12) for _ in range(50)), "a", "", None]
    lexicon = make_lexicon_rows(
        *sorted({("name", random_phrase(4), "low") for _ in range(60)})
    )
    lexicon_df = table(spark, "threat_mapping", lexicon)
    matcher = Matcher(lexicon_df, space_delimited=True, limits=MATCH_METHODS["join"])
    result_df = matcher.annotate(create_texts_df(spark, texts)).drop("id")
    assert_same_rows(
        result_df, [(text, brute_force.matches(text, lexicon)) for text in texts]
    )


@pytest.mark.parametrize("length, words", [(2, 30), (3, 10), (5, 30)])
def test_shared_words_do_not_inflate_join_candidates(spark, monkeypatch, length, words):
    rng = random.Random(length)
    vocabulary = [f"w{i}" for i in range(words)]
    patterns = sorted(
        {f" {' '.join(rng.choices(vocabulary, k=length))} " for _ in range(900)}
    )
    texts = [
        f" {' '.join(rng.sample(vocabulary, words))}{pattern}"
        for pattern in patterns[:20]
    ]
    lexicon = make_lexicon_rows(*(("name", pattern, "low") for pattern in patterns))
    lexicon_df = table(spark, "threat_mapping", lexicon)
    matcher = Matcher(lexicon_df, space_delimited=True, limits=MATCH_METHODS["join"])
    result_df = matcher.annotate(create_texts_df(spark, texts)).drop("id")
    assert_same_rows(
        result_df, [(text, brute_force.matches(text, lexicon)) for text in texts]
    )

    monkeypatch.setattr(
        anchor_join, "_confirmed", lambda _, candidates: candidates["entry"]
    )
    candidates_df = matcher.annotate(create_texts_df(spark, texts))
    assert candidates_df.agg(F.max(F.size("matches"))).first()[0] <= words + length


def test_empty_and_null_patterns_flag_no_rows(spark):
    entries = make_lexicon_rows(("x", "", None), ("x", None, None))
    matcher = Matcher(table(spark, "threat_mapping", entries))
    assert matcher.flagged(create_texts_df(spark, ["", "İ text", None])).isEmpty()


def test_broadcasts_lexicon_only_within_both_limits(spark):
    lexicon_df = table(
        spark,
        "threat_mapping",
        make_lexicon_rows(("x", "abc", "low"), ("y", "de", None)),
    )
    expected = {(2, 10): "automaton", (1, 10): "join", (2, 9): "join"}
    assert {
        limits: Matcher(lexicon_df, limits=BroadcastLimits(*limits)).method
        for limits in expected
    } == expected


def test_automaton_scans_each_text_once_without_shuffle(spark, sample):
    inputs = InputTables(spark, sample)
    matches_df = (
        inputs.matcher().match(inputs.read("text_table")).where(F.col("source") == "x")
    )
    plan = get_physical_plan(matches_df.select("keyword"))
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert (
        "EqualTo(source,x)" in plan and "struct<source:string,content:string>" in plan
    )


def test_finds_obfuscated_keywords(spark):
    obfuscated = (
        *(
            "grab\N{NO-BREAK SPACE} kit",
            "GRAB-KIT",
            "gr@b k1t",
            "gráb ki\N{ZERO WIDTH SPACE}t",
        ),
        *("gra\N{COMBINING ACUTE ACCENT}b_kit", "gr\N{CYRILLIC SMALL LETTER A}b kit"),
        *(
            "g r a b kit",
            "gr ab kit",
            "grabkit",
            "(g.r.a.b.k.i.t)",
            "@grab-kit",
            "ｇｒａｂ ｋｉｔ",
        ),
    )
    other_texts = (
        "grab kit and gr@b kit",
        "grab-kitten",
        "megrab-kit",
        "!!! ???",
        "GROSS",
        "",
        None,
    )
    documents_df = table(
        spark,
        "text_table",
        [{"id": text, "content": text} for text in obfuscated + other_texts],
    )
    kit_entry = ("theft", "Grab kit", None)
    gross_entry = ("noise", "groß", "low")
    entries = make_lexicon_rows(
        kit_entry,
        kit_entry,
        gross_entry,
        ("noise", "?!", "low"),
        ("noise", None, "low"),
    )
    result_df = find_obfuscated_matches(
        documents_df, table(spark, "threat_mapping", entries)
    )
    assert_same_rows(
        result_df,
        [
            ("GROSS", None, *gross_entry),
            *((text, None, *kit_entry) for text in obfuscated),
        ],
    )


def test_obfuscated_match_requires_keyword_symbols(spark):
    expected = {
        "in C + + now": "c++",
        "#z4pmuk first": "#zapmuk",
        "a [ x ]^\\": "[x]^\\",
    }
    texts = (
        *expected,
        "nice music today",
        "basic + +",
        "a zapmuk later",
        "zapmuk first",
    )
    documents_df = table(
        spark, "text_table", [{"id": text, "content": text} for text in texts]
    )
    lexicon_df = table(
        spark,
        "threat_mapping",
        make_lexicon_rows(*(("x", keyword) for keyword in expected.values())),
    )
    result_df = find_obfuscated_matches(documents_df, lexicon_df)
    assert_same_rows(result_df.select("id", "keyword"), expected.items())
