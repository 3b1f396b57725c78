"""Template decontamination and archive revisits on small hand-made cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from ratingkit.llm import template_leaks, warc_revisits

QUESTION = "A train leaves Paris with 120 passengers and Anna boards with 7 km left while Anna waits"


def leaks(make_docs, spark, texts, items=(QUESTION,)):
    benchmark = spark.createDataFrame(list(enumerate(items, 100)), "item_id long, text string")
    rows = template_leaks.template_leaks(make_docs(texts), benchmark).collect()
    return {(r.doc_id, r.item_id) for r in rows}


def test_verbatim_and_reparameterised_questions(make_docs, spark, prose):
    other = QUESTION.replace("Anna", "Bert").replace("Paris", "Rome").replace("120", "95").replace("7 km", "3 mi")
    mixed = QUESTION.replace("Anna waits", "Carl waits").replace("and Anna", "and Bert")
    texts = [f"{prose(1, 30)}. {QUESTION} {prose(2, 30)}", f"{prose(3, 10)} {other}", mixed, prose(4, 200), None, "",
             "A train leaves", f"{other} {prose(5, 9)} {QUESTION}"]
    # One benchmark name must stand for one name: the third text mixes two.
    assert leaks(make_docs, spark, texts) == {(1, 100), (2, 100), (8, 100)}
    assert template_leaks.drop_leaks(
        make_docs(texts), spark.createDataFrame([(1, QUESTION)], "item_id long, text string")).count() == 5


def test_letter_case_does_not_hide_a_question(make_docs, spark, prose):
    texts = [f"{prose(1, 30)} {QUESTION}".upper(), f"{QUESTION} {prose(2, 30)}".lower(), prose(3, 90).upper(),
             QUESTION.upper().replace("120", "95")]
    assert leaks(make_docs, spark, texts) == {(1, 100), (2, 100), (4, 100)}


def test_shared_values_and_single_contradictions(make_docs, spark):
    shop = "Tom has 3 apples and 5 pears left over after selling most of the fruit to friends"
    story = ("The miller carried flour down towards the river. The baker waited there with empty sacks and carts. "
             "The farmer brought grain from the hill before noon. The children counted every sack with great care "
             "while their parents talked about rain, wind and harvest until evening came over the quiet valley.")
    texts = [shop.replace("Tom", "Ann").replace("3", "4").replace("5", "4"), story.replace("The baker", "One baker")]
    assert leaks(make_docs, spark, texts, (shop, story)) == {(1, 100), (2, 101)}
    # A sentence opener counts as a name; where one of three differs, only its own window is left out.
    places = template_leaks.agreeing_places([
        {"place": at, "slots": ["the", None], "values": [value, None]} for at, value in ((0, "a"), (5, "a"), (9, "b"))])
    assert sorted(places) == [0, 5]


def test_ordinary_short_words_stay_literal():
    literal = [template_leaks.template_token(word) for word in ("a", "in", "s", "m", "the")]
    assert all(code & 1 for code in literal) and len(set(literal)) == 5
    assert template_leaks.template_token("km") == template_leaks.template_token("hours") == template_leaks.UNIT


def test_very_long_texts_and_clashing_columns(make_docs, spark, prose):
    assert leaks(make_docs, spark, [prose(1, 200_000) + " " + QUESTION, "word " * 300_000]) == {(1, 100)}


def test_repeated_items_and_small_blocks(make_docs, spark, monkeypatch):
    monkeypatch.setattr(template_leaks, "BLOCK_WINDOWS", 3)
    assert leaks(make_docs, spark, [QUESTION], (QUESTION, None, "", QUESTION)) == {(1, 100), (1, 103)}


def test_empty_tables(make_docs, spark):
    assert leaks(make_docs, spark, []) == set()
    empty = spark.createDataFrame([], "item_id long, text string")
    assert template_leaks.template_leaks(make_docs([QUESTION]), empty).count() == 0


def test_canonical_urls(spark):
    urls = ["HTTP://www.Example.com:80/a/?b=2&utm_source=x&a=1#top", "https://example.com/a?a=1&b=2", "example.com/A", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(warc_revisits.canonical_url("url")).collect()
    assert [r[0] for r in rows] == ["example.com/a?a=1&b=2", "example.com/a?a=1&b=2", "example.com/A", None]


RECORDS = "record_id long, type string, url string, captured timestamp, headers map<string,string>, payload string"


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour)

    site = "http://a.org/x"
    rows = [
        (1, "response", site, at(1), {"ETag": "v1", "Content-Type": "text/html", "Date": "d1"}, "one"),
        (2, "response", site, at(3, 5), {"etag": "v2", "content-type": "text/plain"}, "two"),
        (3, "revisit", "https://www.a.org/x/", at(2), {"ETag": "v1", "Date": "d3", "Content-Type": "none"}, None),
        (4, "revisit", site, at(3, 6), {"ETag": 'W/v2'}, None),
        (5, "revisit", site, at(3, 5), {"ETag": "v1"}, None),  # the response of this instant is not earlier
        (6, "revisit", site, at(9), {"ETag": "other"}, None),
        (7, "revisit", site, at(9), None, None),
        (8, "revisit", None, at(9), {}, None),
        (9, "revisit", "http://b.org", at(9), {}, None),
        (10, "revisit", site, None, {}, None),
    ]
    found = {r.record_id: r for r in warc_revisits.resolve_revisits(spark.createDataFrame(rows, RECORDS)).collect()}
    assert {i: r.response_id for i, r in found.items()} == {3: 1, 4: 2, 5: 1, 6: None, 7: 2, 8: None, 9: None, 10: None}
    assert found[3].headers == {"ETag": "v1", "Date": "d3", "Content-Type": "text/html"}
    assert (found[3].payload, found[4].payload, found[6].payload) == ("one", "two", None)
    assert warc_revisits.resolve_revisits(spark.createDataFrame([], RECORDS)).count() == 0


def test_revisits_equal_a_search_through_all_records(spark):
    """Made-up captures of three URLs, most of one, at a few instants so that ties are common."""
    picker = random.Random(6)
    start = datetime(2024, 2, 28, 23, 58)
    rows = []
    for i in range(500):
        kind = picker.choice(("response", "revisit"))
        when = start + timedelta(seconds=picker.choice((0, 1, 30, 61, 119, 3600, 90_000)) * picker.randrange(4))
        tag = {"ETag": picker.choice("abc")} if picker.random() < 0.3 else {}
        rows.append((i, kind, f"http://x.org/{picker.choice('aaaaab')}", when, tag, "long body " * 1000 + str(i)))
    given = spark.createDataFrame([(*row, "own", "own") for row in rows + rows[::7]],  # some are stored twice
                                  RECORDS + ", site string, found string")
    found = warc_revisits.resolve_revisits(given).collect()
    assert len(found) == sum(row[1] == "revisit" for row in rows + rows[::7])
    by_id = {row[0]: row for row in rows}
    for row in found:
        earlier = [r for r in rows if r[1] == "response" and r[2] == row.url and r[3] < row.captured]
        last = max(earlier, key=lambda r: (r[3], r[0]), default=None)
        own = by_id[row.record_id][4].get("ETag")
        agrees = last and (own is None or "ETag" not in last[4] or own == last[4]["ETag"])
        assert row.response_id == (last[0] if agrees else None)
        assert row.payload == (last[5] if agrees else None)
