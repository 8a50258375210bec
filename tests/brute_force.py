"""Pure Python reference implementations of results SQL can't express, using a parsed HTML tree."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime
from html.parser import HTMLParser
from operator import itemgetter
from statistics import fmean

from tests.building import read_rows


@dataclass
class Node:
    tag: str = ""
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)
    data: str = ""

    @property
    def text(self) -> str:
        if self.tag in ("script", "style"):
            return ""
        return self.data + "".join(child.text for child in self.children)

    def descendants(self):
        for child in self.children:
            yield child
            yield from child.descendants()

    def select(self, selector: str) -> list:
        head, _, rest = selector.partition(" ")
        tag, *qualifiers = re.split(r"(?=[.#])", head)
        matched_nodes = [
            node
            for node in self.descendants()
            if node.tag == tag
            and set(qualifiers)
            <= {f".{name}" for name in node.attributes.get("class", "").split()}
            | {f"#{node.attributes.get('id')}"}
        ]
        return (
            [inner for node in matched_nodes for inner in node.select(rest)]
            if rest
            else matched_nodes
        )

    def first(self, selector: str):
        return next(iter(self.select(selector)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node()]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(node)
        if tag not in ("br", "hr", "img", "meta", "link", "input"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if self.open[-1].tag == tag:
            self.open.pop()

    def handle_data(self, data):
        siblings = self.open[-1].children
        if siblings and siblings[-1].data:
            siblings[-1].data += data
        else:
            siblings.append(Node(data=data))

    def handle_comment(self, data):
        self.open[-1].children.append(Node())


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


class _ParagraphParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.current = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "p" and self.current is None:
            self.current = ""

    def handle_endtag(self, tag):
        if tag == "p" and self.current is not None:
            self.found.append(self.current)
            self.current = None

    def handle_data(self, data):
        if self.current is not None and self.cdata_elem not in ("script", "style"):
            self.current += data


def extract_paragraphs(html: str | None) -> list[str]:
    parser = _ParagraphParser()
    parser.feed(html or "")
    return parser.found


def parse_utc_timestamp(text: str | None) -> datetime | None:
    if not text or "T" not in text or text != text.strip():
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _try_parse_json(body: str | None):
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def _read_successful_fetches(folder: str, table_name: str) -> list[dict]:
    return [row for row in read_rows(folder, table_name) if row["status"] == 200]


def _read_latest_pages(folder: str) -> dict:
    fetches = sorted(
        read_rows(folder, "article_pages"), key=itemgetter("fetched_at", "fetch_id")
    )
    return {(row["crawl_id"], row["url"]): row["html"] for row in fetches}


def extract_footer_tags(footer: Node | None) -> list[str] | None:
    links = footer and footer.select("a")
    return links and [
        a.text for a in links if a.attributes.get("rel") == "category tag"
    ]


def join_text_lines(nodes: list[Node]) -> str:
    return "".join(node.text + "\n" for node in nodes)


def api_articles(folder: str, pages: dict | None = None) -> tuple[dict, list]:
    """Return valid API records keyed by (fetched_at, fetch_id, position), and the rejects."""
    pages = _read_latest_pages(folder) if pages is None else pages
    records = {}
    rejects = []
    for listing in _read_successful_fetches(folder, "api_pages"):
        items = _try_parse_json(listing["body"])
        if not isinstance(items, list):
            rejects.append((listing["fetch_id"], 0, None, "bad_listing"))
            continue
        for position, item in enumerate(items, start=1):
            if item.get("type_of") != "article":
                continue
            url = item.get("url")
            published_at = parse_utc_timestamp(item.get("published_at"))
            html = pages.get((listing["crawl_id"], url))
            body = parse_html(html).first("div#article-body")
            content = join_text_lines(body.select("p")) if body else ""
            failures = {
                "missing_url": not url,
                "missing_time": not item.get("published_at"),
                "bad_time": not published_at,
                "too_old": published_at
                and (listing["fetched_at"].date() - published_at.date()).days > 5,
                "no_page": html is None,
                "no_body": not body,
                "too_short": len(content) <= 50,
            }
            if reasons := [reason for reason, failed in failures.items() if failed]:
                rejects.append((listing["fetch_id"], position, url, reasons[0]))
                continue
            records[listing["fetched_at"], listing["fetch_id"], position] = (
                f"api_example__{item.get('id') or 0}",
                "api_example",
                (item.get("user") or {}).get("name") or None,
                url,
                item.get("title"),
                item.get("description"),
                published_at,
                item.get("tag_list") or [],
                content,
            )
    return records, rejects


def _parse_blog_entry(entry: Node, pages: dict, crawl_id: int) -> tuple | str:
    """Parse a blog entry into a record, or return its reject reason."""
    link = entry.first("h2.entry-title a")
    summary = entry.first("div.entry-summary p")
    url = link and link.attributes.get("href")
    page = parse_html(html := pages.get((crawl_id, url)))
    author = page.first("span.author.vcard a")
    footer = page.first("footer.entry-meta")
    time_node = page.first("time.entry-date.updated")
    body = page.first("div.entry-content div.pf-content")
    published_at = time_node and parse_utc_timestamp(
        time_node.attributes.get("datetime")
    )
    content = join_text_lines(body.children) if body else ""
    checks = {
        "missing_title": link,
        "missing_summary": summary,
        "missing_url": url,
        "no_page": html is not None,
        "no_author": author,
        "no_footer": footer,
        "no_time": time_node,
        "bad_time": published_at,
        "no_body": body,
        "too_short": len(content) > 50,
        "missing_id": "id" in entry.attributes,
    }
    if reasons := [reason for reason, passed in checks.items() if not passed]:
        return reasons[0]
    doc_id = "blog_example__" + entry.attributes["id"].removeprefix("post-")
    metadata = doc_id, "blog_example", author.text, url, link.text, summary.text
    return *metadata, published_at, extract_footer_tags(footer), content


def blog_outcomes(folder: str, pages: dict | None = None) -> tuple[dict, list]:
    """Return valid blog records keyed by (fetched_at, fetch_id, position), and the rejects."""
    pages = _read_latest_pages(folder) if pages is None else pages
    records = {}
    rejects = []
    for listing in _read_successful_fetches(folder, "blog_pages"):
        archive = parse_html(listing["html"])
        is_too_old = (listing["fetched_at"].date() - listing["for_date"]).days > 5
        if not archive.first("div#content"):
            rejects.append((listing["fetch_id"], 0, None, "bad_listing"))
        for position, entry in enumerate(
            archive.select("div#content article"), start=1
        ):
            outcome = (
                "too_old"
                if is_too_old
                else _parse_blog_entry(entry, pages, listing["crawl_id"])
            )
            if isinstance(outcome, str):
                url = (link := entry.first("h2.entry-title a")) and link.attributes.get(
                    "href"
                )
                rejects.append((listing["fetch_id"], position, url, outcome))
            else:
                records[listing["fetched_at"], listing["fetch_id"], position] = outcome
    return records, rejects


def expected_blog_articles(folder: str) -> dict:
    return blog_outcomes(folder)[0]


def expected_recovered_articles(folder: str) -> list[tuple]:
    """Return rejected articles that can be recovered from another fetch of the same URL.

    Each row holds the listing's fetch id, the position, the recovering fetch id and the record.
    """
    fetches_by_url, recovered = defaultdict(list), {}
    successful_fetches = _read_successful_fetches(folder, "article_pages")
    for page in sorted(successful_fetches, key=itemgetter("fetched_at", "fetch_id")):
        fetches_by_url[page["url"]].append(page)
    for table_name, parse_articles in (
        ("api_pages", api_articles),
        ("blog_pages", blog_outcomes),
    ):
        initial_records, _ = parse_articles(folder)
        crawl_ids = {listing["crawl_id"] for listing in read_rows(folder, table_name)}
        for attempt in range(max(map(len, fetches_by_url.values()))):
            candidates = {
                url: pages[attempt]
                for url, pages in fetches_by_url.items()
                if attempt < len(pages)
            }
            candidate_pages = {
                (crawl_id, url): candidates[url]["html"]
                for crawl_id in crawl_ids
                for url in candidates
            }
            records, _ = parse_articles(folder, candidate_pages)
            for key in records.keys() - initial_records.keys():
                recovered[table_name, key] = (
                    *key[1:],
                    candidates[records[key][3]]["fetch_id"],
                    *records[key],
                )
    return list(recovered.values())


def _read_valid_forum_pages(folder: str) -> list[dict]:
    parsed = [
        (row, _try_parse_json(row["body"]))
        for row in _read_successful_fetches(folder, "forum_pages")
    ]
    return [
        row | body["data"]
        for row, body in parsed
        if isinstance(body, dict) and "data" in body
    ]


def expected_forum_rejects(folder: str) -> list[tuple]:
    valid_pages = {page["fetch_id"]: page for page in _read_valid_forum_pages(folder)}
    rejects = [
        (page["fetch_id"], 0, page["channel"], None, None, "bad_listing")
        for page in _read_successful_fetches(folder, "forum_pages")
        if page["fetch_id"] not in valid_pages
    ]
    for page in valid_pages.values():
        for position, post in enumerate(
            (child["data"] for child in page["children"]), start=1
        ):
            created_at = datetime.fromtimestamp(post.get("created_utc") or 0, UTC)
            failures = {
                "missing_text": not post.get("selftext"),
                "missing_time": not post.get("created_utc"),
                "too_old": (page["fetched_at"].date() - created_at.date()).days > 5,
            }
            if reasons := [reason for reason, failed in failures.items() if failed]:
                location = page["fetch_id"], position, page["channel"]
                rejects.append(
                    (*location, post.get("id"), post.get("permalink"), reasons[0])
                )
    return rejects


def expected_forum_posts(folder: str) -> dict:
    """Return valid forum records keyed by (fetched_at, fetch_id, position)."""
    records = {}
    for page in _read_valid_forum_pages(folder):
        for position, post in enumerate(child["data"] for child in page["children"]):
            created_at = datetime.fromtimestamp(post.get("created_utc") or 0, UTC)
            if (
                post.get("selftext")
                and (page["fetched_at"].date() - created_at.date()).days <= 5
            ):
                records[page["fetched_at"], page["fetch_id"], position] = (
                    f"forum_example__{'0' if post.get('id') is None else post['id']}",
                    "forum_example",
                    post.get("author") or None,
                    post.get("permalink"),
                    post.get("title"),
                    None,
                    created_at,
                    [page["channel"]],
                    post["selftext"],
                )
    return records


def expected_blog_markup(folder: str) -> list[tuple]:
    counts_by_day = defaultdict(list)
    for row in _read_successful_fetches(folder, "article_pages"):
        if row["source"] == "blog_example" and row["html"] is not None:
            page = parse_html(row["html"])
            time_node = page.first("time.entry-date.updated")
            required_selectors = (
                "span.author.vcard a",
                "footer.entry-meta",
                "div.entry-content div.pf-content",
            )
            bad_time = bool(time_node) and not parse_utc_timestamp(
                time_node.attributes.get("datetime")
            )
            counts = (
                1,
                *(not page.first(selector) for selector in required_selectors),
                not time_node,
                bad_time,
            )
            counts_by_day[row["fetched_at"].date()].append(counts)
    return [(day, *map(sum, zip(*counts))) for day, counts in counts_by_day.items()]


def expected_cursor_chains(folder: str) -> list[tuple]:
    pages = _read_valid_forum_pages(folder)

    def get_next_pages(page: dict) -> list[dict]:
        next_key = (page["crawl_id"], page.get("after"))
        return [
            row
            for row in pages
            if next_key[1] and (row["crawl_id"], row["after_cursor"]) == next_key
        ]

    depths, frontier, depth = (
        {},
        [page for page in pages if page["after_cursor"] is None],
        1,
    )
    while frontier:
        depths |= {page["fetch_id"]: depth for page in frontier}
        frontier = [
            row
            for page in frontier
            for row in get_next_pages(page)
            if row["fetch_id"] not in depths
        ]
        depth += 1
    return [
        (
            page["fetch_id"],
            page["crawl_id"],
            depths.get(page["fetch_id"]),
            is_next_page_missing,
        )
        for page in pages
        for is_next_page_missing in [
            bool(page.get("after")) and not get_next_pages(page)
        ]
    ]


def matches(text: str | None, lexicon: list[dict]) -> list[tuple]:
    """Return the entries whose pattern occurs in the text, in lexicon order, with duplicates."""
    lowercase_text = (text or "").lower()
    return [
        (entry["category"], entry["pattern"], entry["severity"])
        for entry in lexicon
        if entry["pattern"] and entry["pattern"].lower() in lowercase_text
    ]


def expected_author_risks(folder: str) -> list[tuple]:
    lexicon = read_rows(folder, "threat_mapping")
    flags_by_author = defaultdict(list)
    tags_by_author = defaultdict(set)
    authors_by_tag = defaultdict(set)
    for row in read_rows(folder, "text_table"):
        if row["author"] is not None:
            flags_by_author[row["author"]].append(
                bool(matches(row["content"], lexicon))
            )
            for tag in filter(None, row["tags"] or []):
                tags_by_author[row["author"]].add(tag.lower())
                authors_by_tag[tag.lower()].add(row["author"])
    base_risk = {author: fmean(flags) for author, flags in flags_by_author.items()}
    risk = base_risk
    for _ in range(10):
        tag_risk = {
            tag: fmean(risk[author] for author in authors)
            for tag, authors in authors_by_tag.items()
        }
        risk = base_risk | {
            author: (base_risk[author] + fmean(tag_risk[tag] for tag in tags)) / 2
            for author, tags in tags_by_author.items()
        }
    return [(author, base_risk[author], risk[author]) for author in base_risk]
