"""Small edge-case input tables: nulls, ties, duplicates, hot keys, boundaries and malformed data.

All texts, names and payloads are synthetic, and many are intentionally corrupted.
"""

import json
import random
from datetime import timedelta

from tests.building import make_lexicon_rows, utc
from textwarden.schemas import RECORD_FIELDS

LEXICON = make_lexicon_rows(
    ("theft", "grab kit", "critical"),
    ("theft", "grab kit", "critical"),
    ("fraud", "grab kit", "low"),
    ("theft", "grab", "high"),
    ("theft", "Grab", None),
    ("fraud", "100% sure", "medium"),
    ("fraud", "a.c", "high"),
    ("fraud", "c++", "urgent"),
    ("fraud", "abab", "critical"),
    ("noise", "ЖУК", "high"),
    ("noise", "🐍 oil", "low"),
    ("noise", "one\ntwo", "low"),
    ("noise", "never found", "low"),
    ("noise", "", "high"),
    ("noise", None, "high"),
)

_SAMPLE_PHRASES = (
    *(
        "GRAB KIT",
        "grabbed",
        "_grab_",
        "100% sure",
        "100 sure",
        "a.c",
        "abc",
        "c++",
        "c++x",
    ),
    *(
        "ababab",
        "xabab abab",
        "жук",
        "жуки",
        "🐍 oil",
        "𝐀grab",
        "grab𝐀",
        "one\ntwo",
        'say "so"\\',
    ),
    *(
        "plain",
        "plain",
        "filler",
        "filler",
        "words",
        "words",
        "more",
        "more",
        "a" * 50,
        "\t",
    ),
)
_AUTHORS = (
    "hot",
    "hot",
    "hot",
    "hot",
    "Hot",
    "ann",
    "bo",
    "cy",
    "dee",
    "Éd",
    "😀",
    "ｚ",
    "",
    None,
)
_SOURCES = (
    "api_example",
    "api_example",
    "forum_example",
    "blog_example",
    "a/b=c",
    "",
    None,
)
_TAGS = (
    *["news"] * 3,
    "News",
    "grab",
    "one",
    "two",
    "t1",
    "t2",
    "t3",
    "t4",
    " ",
    "",
    None,
)
_TIMESTAMP_STRINGS = (
    *(
        "2025-03-01T10:00:00",
        "2025-03-01T12:00:00+02:00",
        "2025-03-01T10:00:00.000001Z",
    ),
    *(
        "2025-03-06T23:30:00-05:00",
        "2025-03-09T02:30:00",
        "2025-03-08T00:00:00.5+05:30",
    ),
    *("1969-12-31T23:59:59.999999Z", "2031-01-01T00:00:00Z", "2025-02-30T10:00:00Z"),
    *(
        "2025-03-01",
        "2025",
        "2025-03-01 10:00:00",
        "2025-03-01T10:00:00Z\n",
        "soon",
        "",
        None,
    ),
)
_ONE_MICROSECOND = timedelta(microseconds=1)
# Offsets at, just above and far from the burst, inactivity and week thresholds.
_TIME_DELTAS = (
    *(
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=60),
        timedelta(minutes=90) + _ONE_MICROSECOND,
    ),
    *(
        timedelta(hours=24),
        timedelta(hours=48) + _ONE_MICROSECOND,
        timedelta(hours=168),
    ),
    *(
        timedelta(hours=168) + _ONE_MICROSECOND,
        -_ONE_MICROSECOND,
        timedelta(days=21),
        timedelta(days=-21_000),
    ),
)
# Around midnight UTC, and across the start of daylight saving time in North America.
_RUN_TIMES = tuple(
    map(
        utc,
        (
            "2025-03-01T10:00",
            "2025-03-07T23:59:59.999999",
            "2025-03-08",
            "2025-03-09T10:00",
        ),
    )
)
_POST_TIMES = (1740873600, 1740873599.75, 1741000000.123456)
_ABSENT = object()


def _drop_absent_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not _ABSENT}


def _text(rng: random.Random, max_phrases: int = 4) -> str:
    return " ".join(rng.choices(_SAMPLE_PHRASES, k=rng.randint(0, max_phrases)))


def _random_record(rng: random.Random) -> dict:
    return {
        "source": rng.choice(_SOURCES),
        "author": rng.choice(_AUTHORS),
        "article_url": rng.choice(("/a", "/a", "/A", "", None)),
        "title": rng.choice(("one", "one", "", None, _text(rng, 1))),
        "short_description": rng.choice(("two", None, _text(rng, 1))),
        "tags": rng.choice((None, *(rng.choices(_TAGS, k=n) for n in range(3)))),
        "content": _text(rng),
    }


def _random_raw_record(rng: random.Random) -> dict:
    typical_id = f"api_example__{rng.randint(130, 170)}"
    doc_id = rng.choice(
        (
            "api_example__0",
            "api_example__0",
            typical_id,
            typical_id,
            typical_id,
            typical_id,
        )
    )
    record = _random_record(rng) | {
        "id": doc_id if rng.random() < 0.9 else rng.choice(("api_example__", "", None)),
        "created_at_utc": rng.choice(_TIMESTAMP_STRINGS),
    }
    duplicate_fields = {"content": "grab kit", "title": None}
    return record | rng.choice(
        ({}, {}, {}, {}, duplicate_fields, duplicate_fields, {"content": None})
    )


def _maybe_corrupt_json(rng: random.Random, value) -> str:
    body = json.dumps(
        value, indent=rng.choice((None, 2)), ensure_ascii=rng.random() < 0.5
    )
    corrupt_bodies = (
        body[:-1],
        body[: len(body) // 2],
        body + "]",
        body + body,
        "",
        "null",
        "{}",
        "7",
    )
    return body if rng.random() < 0.75 else rng.choice(corrupt_bodies)


def _make_lexicon_revision(
    revision: int, saved_at: str, entries: list[dict], damage: str = ""
) -> dict:
    config = {"unused": []}
    for entry in entries:
        config_entry = _drop_absent_fields(
            pattern=entry["pattern"], severity=entry["severity"] or _ABSENT, note=[1]
        )
        config.setdefault(entry["category"], []).append(config_entry)
    return {
        "revision": revision,
        "saved_at": utc(saved_at),
        "body": json.dumps(config) + damage,
    }


def _random_fetch(rng: random.Random, index: int) -> dict:
    delay = rng.choice(
        (timedelta(0), timedelta(minutes=10), timedelta(minutes=10) + _ONE_MICROSECOND)
    )
    return {
        "fetch_id": 5_000_000_000 + index,
        "crawl_id": rng.randint(1, 2),
        "attempt": rng.randint(0, 2),
        "fetched_at": rng.choice(_RUN_TIMES[:2]) + delay,
        "status": rng.choices((200, 404, 500, None), (12, 1, 1, 1))[0],
    }


def _pick_with_edge_cases(rng: random.Random, typical_value, *edge_cases):
    return typical_value if rng.random() < 0.85 else rng.choice(edge_cases)


def _random_api_item(rng: random.Random) -> dict:
    return _drop_absent_fields(
        type_of=_pick_with_edge_cases(
            rng, "article", "Article", "video", None, _ABSENT
        ),
        id=_pick_with_edge_cases(rng, rng.randint(140, 160), 2**40, 0, None, _ABSENT),
        url=_pick_with_edge_cases(rng, f"/api/{rng.randint(0, 14)}", "", None, _ABSENT),
        title=rng.choice(("A title", " ", "", None, _ABSENT)),
        description=rng.choice(("0", "null", None, _ABSENT)),
        published_at=_pick_with_edge_cases(
            rng, rng.choice(_TIMESTAMP_STRINGS[:9]), *_TIMESTAMP_STRINGS[9:], _ABSENT
        ),
        tag_list=rng.choice((["b", None, "a"], [], None, _ABSENT)),
        user=rng.choice(
            ({"name": "ann"}, {"name": ""}, {"handle": "x"}, {}, None, _ABSENT)
        ),
        **{rng.choice(("extra", "Extra", "a.b")): {"id": 1}},
    )


def _random_api_listing(rng: random.Random) -> list[dict]:
    return [_random_api_item(rng) for _ in range(rng.randint(0, 7))]


def _random_forum_listing(rng: random.Random) -> dict:
    posts = [
        _drop_absent_fields(
            id=_pick_with_edge_cases(rng, rng.choice("abcdefgh"), "", None, _ABSENT),
            author=rng.choice(("ann", "", None, _ABSENT)),
            title=rng.choice(("A title", "", _ABSENT)),
            permalink=rng.choice(("/p", None, _ABSENT)),
            selftext=_pick_with_edge_cases(rng, _text(rng), " ", None, _ABSENT),
            created_utc=_pick_with_edge_cases(
                rng, rng.choice(_POST_TIMES), 0, -5, None, _ABSENT
            ),
        )
        for _ in range(rng.randint(0, 4))
    ]
    cursor = _pick_with_edge_cases(rng, rng.choice("pqrstu"), "", None, _ABSENT)
    return {
        "data": _drop_absent_fields(
            after=cursor, children=[{"data": post} for post in posts]
        )
    }


_HTML_BLOCKS = (
    "<p>A paragraph that is long enough to be kept, all on its own.</p>",
    "<P\nclass=x>Fish &amp; chips &amp;lt; &eacute;&#233;&#xE9;&#128013; &#150; &nope; a < b</P>",
    '<p><a title="a > b" href=/x>link</a><!-- <p>hidden</p> --><br/>rest</p>',
    '<div class="note"><div><p>nested</p></div><script>w("</div><p>no")</script></div>',
    "<pre>not a paragraph</pre><picture><img src='a.png'></picture>",
    "bare text &copy 2025",
    "<!-- a comment -->",
    "<hr>",
    "<p></p>",
    " \n",
)


def _random_article_page(rng: random.Random, index: int) -> dict:
    body = "".join(rng.choices(_HTML_BLOCKS, k=rng.randint(0, 9)))
    if index % 2:
        opening_tag = _pick_with_edge_cases(
            rng,
            rng.choice(('<div id="article-body">', "<DIV lang=x ID=article-body>")),
            '<div id="article-body-v2">',
            """<div data-id="article-body" title=' id="article-body"'>""",
        )
        html = f"<p>before</p>{opening_tag}{body}</div><p>after</p>"
        source = "api_example"
        url = f"/api/{rng.randint(0, 13)}"
    else:
        datetime_attr = _pick_with_edge_cases(
            rng, f'datetime="{rng.choice(_TIMESTAMP_STRINGS[:9])}"', "datetime", ""
        )
        tags = rng.choice(
            ("", "<a rel='category tag'>A &amp; B</a><a rel=tag>no</a>" * 2)
        )
        parts = (
            '<span class="author vcard">none</span><span class="vcard x author"><a>Ann</a></span>',
            f'<time class="entry-date">no</time><time {datetime_attr} class="updated entry-date">t</time>',
            f'<div class="entry-content"><div><div class=pf-content>{body}</div></div></div>',
            f'<footer class="entry-meta">{tags}</footer>',
        )
        decoys = '<div class="pf-content">no</div><a rel="category tag">no</a>'
        rendered_parts = (
            _pick_with_edge_cases(rng, part, part, f"<script>{part[:60]}</script>")
            for part in parts
        )
        html = decoys + "".join(rendered_parts)
        source = "blog_example"
        url = f"/blog?n={rng.randint(0, 13)}&x=1"
    request = _random_fetch(rng, index) | {"source": source, "url": url}
    return request | {"html": _pick_with_edge_cases(rng, html, html, None)}


def _random_archive_html(rng: random.Random) -> str:
    def random_entry() -> str:
        id_attr = _pick_with_edge_cases(
            rng, f"id='post-{rng.randint(1, 20)}'", "", "id=7"
        )
        href = _pick_with_edge_cases(
            rng, f'href="/blog?n={rng.randint(0, 14)}&amp;x=1"', 'href=""', ""
        )
        summary = _pick_with_edge_cases(
            rng, "<p>First &hellip;</p><p>Second</p>", "<p></p>", ""
        )
        return (
            f'<article {id_attr}><a href="/no">no</a><h2 class="wide entry-title"><a {href}>'
            "A <em>title</em></a></h2>"
            f"<div class=entry-summary><div></div>{summary}</div></article>"
        )

    entries = "".join(random_entry() for _ in range(rng.randint(0, 5)))
    container_id = _pick_with_edge_cases(rng, "content", "notice")
    return f'<div id="{container_id}"><div>Archive</div>{entries}</div><aside>{random_entry()}</aside>'


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    documents = [
        _random_record(rng)
        | {
            "id": f"api_example__{i}",
            "created_at_utc": _pick_with_edge_cases(
                rng, utc("2025-02-22") + rng.choice(_TIME_DELTAS), None
            ),
        }
        for i in range(150)
    ]
    unchanged_records = [
        row
        | {
            "created_at_utc": row["created_at_utc"]
            and row["created_at_utc"].isoformat()
        }
        for row in documents[1:6]
    ]
    raw_records = [
        record | {"record_id": 2**33 + i, "collected_at": rng.choice(_RUN_TIMES)}
        for i, record in enumerate(
            [*unchanged_records, *(_random_raw_record(rng) for _ in range(160))]
        )
    ]
    chunks = [
        [
            {name: row[name] for name in rng.sample(RECORD_FIELDS, 8)}
            | {"collector": {"v": 1}}
            for row in (_random_raw_record(rng) for _ in range(rng.randint(0, 5)))
        ]
        for _ in range(30)
    ]
    additions = make_lexicon_rows(
        ("theft", "grab kit", "low"), ("new", "filler", "high")
    )
    revised_lexicon = LEXICON[3:] + additions * 2
    return {
        "text_table": documents,
        "raw_records": raw_records
        + rng.choices(raw_records, k=20)
        + [raw_records[9]] * 30,
        "raw_files": [
            {
                "file_id": i,
                "file_name": "chunk.json",
                "written_at": rng.choice(_RUN_TIMES),
                "body": _maybe_corrupt_json(rng, records),
            }
            for i, records in enumerate(
                [*chunks, [None], [1], {"id": "x", "content": "x"}]
            )
        ],
        "review_labels": [
            {
                "review_id": i,
                "id": f"api_example__{rng.randint(80, 160)}",
                "reviewed_at": utc("2025-02-15")
                - rng.choice((timedelta(0), _ONE_MICROSECOND, _ONE_MICROSECOND)),
                "is_threat": rng.choice((True, False, None)),
                "emotion": rng.choice(("joy", "fear", "anger", None)),
            }
            for i in range(120)
        ],
        "threat_mapping": LEXICON,
        "watchlist": LEXICON
        + make_lexicon_rows(*(("names", f"name {n}", None) for n in range(40))),
        "mapping_files": [
            _make_lexicon_revision(1, "2025-03-07T23:59:59.999999", LEXICON[:6]),
            _make_lexicon_revision(2, "2025-03-09T00:00", LEXICON[6:]),
            _make_lexicon_revision(3, "2025-03-08T00:00", []),
            _make_lexicon_revision(4, "2025-03-01T00:00", LEXICON, damage="}"),
            _make_lexicon_revision(5, "2025-03-09T10:00", revised_lexicon),
            {"revision": 6, "saved_at": utc("2025-03-09"), "body": '{"theft": "grab"}'},
        ],
        "api_pages": [
            _random_fetch(rng, i)
            | {
                "page_num": 1,
                "body": _maybe_corrupt_json(rng, _random_api_listing(rng)),
            }
            for i in range(40)
        ],
        "forum_pages": [
            _random_fetch(rng, i)
            | {
                "channel": rng.choice(("news", "News", "everything")),
                "after_cursor": rng.choice((*"pqrstv", "", None)),
                "body": _pick_with_edge_cases(
                    rng, _maybe_corrupt_json(rng, _random_forum_listing(rng)), None
                ),
            }
            for i in range(60)
        ],
        "blog_pages": [
            _random_fetch(rng, i)
            | {
                "for_date": utc(f"2025-03-0{rng.randint(1, 4)}").date(),
                "html": _random_archive_html(rng),
            }
            for i in range(40)
        ],
        "article_pages": [_random_article_page(rng, i) for i in range(160)],
        "pages": [
            {
                "page_id": n,
                "html": "".join(rng.choices((*_HTML_BLOCKS, "<p>open"), k=n)) or None,
            }
            for n in range(20)
        ],
    }
