"""Tests that parsers extract valid records and flag invalid input. All payloads are synthetic."""

import json
from datetime import date

import pytest

from newsframe import schemas
from newsframe.operators.cleaning import normalize_published_date
from newsframe.sources.api_replies import parse_api_replies
from newsframe.sources.article_files import (
    parse_article_files,
    read_articles_json,
    read_articles_json_lines,
)
from newsframe.sources.feeds import parse_feeds
from newsframe.sources.records import conform_articles, explode_records
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_rows, collect_sorted_tuples

BODIES_SCHEMA = schemas.record(id=schemas.LONG, source=schemas.TEXT, body=schemas.TEXT)


def rss(item: str) -> str:
    return f"<rss><channel><item>{item}</item><item><title>z</title></item></channel></rss>"


def atom(entry: str) -> str:
    return f'<feed xmlns="http://www.w3.org/2005/Atom"><entry>{entry}</entry></feed>'


MINIMAL_FEED = rss("<title>t</title>")
FEEDS = [
    rss("<title>a</title><title>b</title>"),
    rss("<title/><title>b</title>"),
    rss('<title type="html">a &amp;lt; <![CDATA[ <b>&amp; ]]> &#x1F600; </title>'),
    rss("<title>\t\n\u00a0a\r\nb  </title><link>007</link><pubDate>null</pubDate>"),
    rss(
        "<title>a<!-- </rss> -->b</title><description><![CDATA[</rss>]]></description>"
    ),
    rss('<m:title xmlns:m="urn:m">m</m:title><x><title>in</title></x><title>t</title>'),
    rss("<Title>wrong case</Title>"),
    rss(""),
    rss(f"<description>{'<![CDATA[<p>x</p>]]> &amp; ' * 20_000}</description>"),
    "<rss><channel>" + "<item><title>t</title></item>" * 5000 + "</channel></rss>",
    "<rss/>",
    '<rss version="2.0" note="a/b>c"><channel/></rss >',
    "<rss><item><title>no channel</title></item></rss>",
    "<rss><channel><item/></channel><channel/><channel><item/></channel></rss>",
    f'<?xml version="1.0"?>\n<!-- a --><?style a?><!DOCTYPE rss>\n{MINIMAL_FEED}\n<!-- b -->\n',
    f"\ufeff{MINIMAL_FEED}",
    atom(
        '<link rel="enclosure" href="no"/><link href=" yes "/><link rel="alternate" href="no"/>'
    ),
    atom(
        '<link rel="alternate" href="a&amp;b"/><title type="text"> t </title><summary/>'
    ),
    atom('<link rel="" href="no"/><link rel="self" href="no"/><updated>2024</updated>'),
    atom('<link/><link href="second"/>'),
    atom('<link>text</link><link href="second"/>'),
    atom('<link href="first">text</link><source><title>inner</title></source>'),
    "<feed><entry><title>no namespace</title></entry></feed>",
    "<feed/>",
    atom("<title>t</title><source><feed>z</feed></source>"),
    rss("<title>t</title><extra><rss/><rss>inner</rss></extra>"),
    '<!DOCTYPE rss [<!ENTITY co "Bank">]>' + rss("<title>&co; &amp; co</title>"),
    '<!DOCTYPE feed [<!ENTITY e "]>">]>'
    + atom('<link href="&e;"/><summary> &e; </summary>'),
    '<!DOCTYPE rss [<!ENTITY far SYSTEM "file:///etc/hostname">]>'
    + rss("<title>&far;</title>"),
    None,
    "",
    " \n",
    "Service unavailable",
    "<html><channel><item><title>t</title></item></channel></html>",
    f"<wrap>{MINIMAL_FEED}</wrap>",
    f' <?xml version="1.0"?>{MINIMAL_FEED}',
    rss("<title>&nbsp;</title>"),
    rss("<title>a & b</title>"),
    rss("<title>a</link>"),
    rss("<ignored><open></ignored>"),
    rss("<title>\x01</title>"),
    f"{MINIMAL_FEED}junk",
    f"{MINIMAL_FEED}<a/>",
    MINIMAL_FEED + MINIMAL_FEED,
    *[MINIMAL_FEED[:length] for length in range(1, len(MINIMAL_FEED))],
]

VALID_JSON_ARRAY = '[{"title": "a", "url": "u"}, {"title": "b"}]'
JSON_ARRAYS = [
    '[{"title": 1.50, "url": 1e3, "summary": -0, "published_at": 20240208, "seendate": 2.0E+1}]',
    '[{"title": "a\\": 1.50, \\\\", "url" :\n-1.10, "tags": [1.0, {"a": 2.50}], "domain": 7}]',
    '[{"title": true, "url": null, "domain": "", "source": false}, {"Title": "x"}, {}]',
    '[{"title": " \\ud83d\\ude00\\u00e9\\n\\/ ", "domain": null}, {"title": ""}, {"title": " "}]',
    '[{"title": "first", "title": "second"}]',
    json.dumps([{"title": 'a"' * 50_000, "url": 0.5}] * 3 + [{"title": "t"}] * 5000),
    '[{"title": "a"}, null, {"title": "b"}]',
    '[{"title": "a"}, 1, "text", [], {"title": "b"}]',
    json.dumps(
        [
            json.dumps({"title": "ghost"}),
            {"title": "{", "tags": ["{"]},
            ' {"title": "b"}',
        ]
    ),
    '[{"url": "a,", "title": "{x}"}, "\\u007b\\"title\\": \\"ghost\\"}", "[{\\"title\\": 1}]"]',
    "[]",
    "null",
    '{"title": "not an array"}',
    "[{'title': 'a'}]",
    '[{"title": NaN}]',
    '[{"title": 01.5}]',
    '[{"title": 1.}]',
    '[{"title": "a"},]',
    '[{"title": "line\nbreak"}]',
    f" \n{VALID_JSON_ARRAY}\n",
    f"{VALID_JSON_ARRAY} x",
    f"{VALID_JSON_ARRAY}]",
    f"{VALID_JSON_ARRAY}}}",
    VALID_JSON_ARRAY * 2,
    *[VALID_JSON_ARRAY[:length] for length in range(len(VALID_JSON_ARRAY))],
]
API_RESPONSES = [
    None,
    "{}",
    "Too many calls",
    VALID_JSON_ARRAY,
    *[f'{{"articles": {a}}}' for a in JSON_ARRAYS],
]


def make_landing_rows(bodies):
    return [
        {"id": row_id, "source": "s", "body": body}
        for row_id, body in enumerate(bodies)
    ]


@pytest.mark.parametrize(
    "parse, expect, bodies",
    [
        (parse_feeds, brute_force.feed_records, FEEDS),
        (parse_article_files, brute_force.file_records, JSON_ARRAYS),
        (parse_api_replies, brute_force.reply_records, API_RESPONSES),
    ],
    ids=["feeds", "files", "replies"],
)
def test_parsers_match_standard_library(spark, parse, expect, bodies):
    expected = [
        {"id": row["id"], **record}
        for row in make_landing_rows(bodies)
        for record in expect(row)
    ]
    parsed_df = parse(make_df(spark, make_landing_rows(bodies), BODIES_SCHEMA))
    assert_same_rows(collect_rows(explode_records(parsed_df, "id")), expected)


def test_flags_only_unparseable_feeds(spark):
    problems = dict(
        collect_sorted_tuples(
            parse_feeds(make_df(spark, make_landing_rows(FEEDS), BODIES_SCHEMA)),
            "id",
            "problem",
        )
    )
    flagged_bodies = [body for row_id, body in enumerate(FEEDS) if problems[row_id]]
    assert flagged_bodies == [
        body for body in FEEDS if brute_force.parse_feed_entries(body) is None
    ]
    assert set(problems.values()) == {None, "empty", "not_a_feed", "malformed"}


def test_reads_json_directory_and_flags_invalid_files(spark, tmp_path):
    (tmp_path / "more é").mkdir()
    (tmp_path / "more é" / "a.json").write_text(json.dumps([{"title": "é"}], indent=2))
    (tmp_path / "b.json").write_text(VALID_JSON_ARRAY[:-1])
    (tmp_path / "c.json").write_text("\n")
    (tmp_path / "more é" / "zero.json").touch()
    files_df = read_articles_json(spark, str(tmp_path))
    assert [
        (path.rpartition("/")[2], problem)
        for path, problem in collect_sorted_tuples(files_df, "path", "problem")
    ] == [
        ("b.json", "malformed"),
        ("c.json", "empty"),
        ("a.json", None),
        ("zero.json", "empty"),
    ]
    assert collect_sorted_tuples(explode_records(files_df), "position", "title") == [
        (1, "é")
    ]


def test_json_lines_reader_preserves_seq(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text(
        '{"seq": 2, "title": "a"}\n{"title": \n{"title": "b"}\n'
    )
    records_df = read_articles_json_lines(spark, str(tmp_path))
    assert collect_sorted_tuples(records_df, "seq", "title") == [
        (None, None),
        (None, "b"),
        (2, "a"),
    ]


def test_conforms_arbitrary_input_to_raw_schema(spark):
    conformed_df = conform_articles(
        spark.sql("SELECT 20240208 AS published_at, 1 AS seq, 2 AS other")
    )
    assert conformed_df.schema.simpleString() == schemas.RAW_ARTICLES.simpleString()
    assert collect_sorted_tuples(conformed_df, "seq", "published_at", "title") == [
        (1, "20240208", None)
    ]


DAY = date(2024, 2, 8)
PARSEABLE_DATES = {
    "2024-02-08": (DAY, "iso"),
    "  2024-02-08 whatever": (DAY, "iso"),
    "2024-02-08T23:30:00-07:00": (DAY, "iso"),
    "0001-01-01": (date.min, "iso"),
    "1582-10-10": (date(1582, 10, 10), "iso"),
    "9999-12-31T": (date.max, "iso"),
    "20240208T053000Z": (DAY, "compact"),
    "Thu, 08 Feb 2024 05:30:00 +0700": (DAY, "feed"),
    "Xyz, 8 FEB 2024 ": (DAY, "feed"),
    "29 feb 2024": (date(2024, 2, 29), "feed"),
}
UNPARSEABLE_DATES = [
    None,
    "",
    "2024",
    "1707370200",
    "20240208",
    "2024-2-8",
    "2024-02-08\n",
    "\t2024-02-08",
    "2024-02-08t05:30",
    "2024-02-081",
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    "20240230T",
    "٢٠٢٤-٠٢-٠٨",
    "08 Mei 2024",
    "8 February 2024",
    "8  Feb 2024",
    "Thu,08 Feb 2024",
    "00 Feb 2024",
    "08 Feb 24",
    "08 Feb 0000",
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_normalizes_published_dates(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {**PARSEABLE_DATES, **dict.fromkeys(UNPARSEABLE_DATES, (None, None))}
    records_df = make_df(
        spark, [{"published_at": text} for text in expected], schemas.RAW_ARTICLES
    )
    actual = collect_sorted_tuples(
        normalize_published_date(records_df),
        "published_at",
        "published_date",
        "date_form",
    )
    assert {text: (day, date_format) for text, day, date_format in actual} == expected
    iso_only_df = normalize_published_date(records_df, forms=["iso"]).dropna(
        subset="published_date"
    )
    assert set(collect_sorted_tuples(iso_only_df, "date_form")) == {("iso",)}
