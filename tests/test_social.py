"""Lexicon comment sentiment, post summaries and symbol mentions on small
made-up comments and posts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import social as so
from marketlens.plans import social as jobs

LEXICON = [("good", 2.0), ("bad", -2.0), ("moon", 1.0), ("🚀", 2.5)]
COMMENT_SCHEMA = "comment_id long, post_id long, position int, author string, body string, created_utc long"


def _compound(spark, bodies):
    # Made-up forum comments for the test.
    rows = [(i, 1, i, "u", b, 1_790_000_000 + i) for i, b in enumerate(bodies)]
    comments = spark.createDataFrame(rows, COMMENT_SCHEMA)
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    out = {r["comment_id"]: r["compound"] for r in so.comment_polarity(comments, lex).collect()}
    return [out[i] for i in range(len(bodies))]


def test_compound_rules(spark):
    plain, negated, boosted, shouted, exclaimed, none, empty, null, emoji, contrast = _compound(spark, [
        "good", "not good", "very good", "GOOD day", "good!!", "nothing here", "", None, "🚀", "good but bad"])
    assert plain == pytest.approx(2.0 / (4.0 + 15.0) ** 0.5)
    assert negated < 0 < plain
    assert boosted > plain
    assert shouted > plain
    assert exclaimed > plain
    assert none == 0.0 and empty == 0.0
    assert null is None
    assert emoji > plain
    assert contrast < 0  # the clause after "but" weighs more


def test_repeated_comment_counts_once(spark):
    rows = [(7, 1, 1, "u", "good good", 1), (7, 1, 1, "u", "good good", 1)]
    comments = spark.createDataFrame(rows, COMMENT_SCHEMA)
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    once = spark.createDataFrame(rows[:1], COMMENT_SCHEMA)
    both = so.comment_polarity(comments, lex).collect()
    single = so.comment_polarity(once, lex).collect()
    assert len(both) == 1
    assert both[0]["compound"] == pytest.approx(single[0]["compound"])


def test_post_sentiment_leaves_out_last_comment(spark):
    labels = spark.createDataFrame(
        [(1, 10, 1, 1), (2, 10, 2, 1), (3, 10, 3, -1), (4, 11, 1, 1), (5, 12, 2, 0), (6, 12, 2, 1)],
        "comment_id long, post_id long, position int, polarity int")
    default = {r["post_id"]: (r["post_sentiment"], r["num_comments"]) for r in so.post_sentiment(labels).collect()}
    # post 10: (1 + 1) / 3 leaving out position 3; post 11: single comment gives 0;
    # post 12: tie on position, the larger comment id is last.
    assert default[10] == (pytest.approx(2 / 3), 3)
    assert default[11] == (0.0, 1)
    assert default[12] == (0.0, 2)
    full = {r["post_id"]: r["post_sentiment"] for r in so.post_sentiment(labels, include_last=True).collect()}
    assert full[10] == pytest.approx(1 / 3)


def test_post_mentions_tokens_and_window(spark):
    # Made-up posts for the test.
    posts = spark.createDataFrame([
        (1, "Buy $abc now", "ABC ABC and brk.b", 1_798_761_000),
        (2, "old news", "ABC", 1_700_000_000),
        (3, None, "ABCD is not ABC.", 1_798_761_500),
    ], "post_id long, title string, body string, created_utc long")
    universe = spark.createDataFrame([("ABC",), ("BRK.B",)], "symbol string")
    got = sorted(tuple(r) for r in so.post_mentions(posts, universe, "2026-12-31").collect())
    assert got == [(1, "ABC"), (1, "BRK.B")]


def test_latest_comment(spark):
    comments = spark.createDataFrame([(1, 5, 1, "a", "x", 100), (2, 5, 2, "b", "y", 300), (2, 5, 2, "b", "y", 300)],
                                     COMMENT_SCHEMA)
    row = so.latest_comment(comments).collect()[0]
    assert row["latest_comment_utc"] == 300
    assert row["latest_comment_at"].timestamp() == 300


def test_timeline_takes_latest_then_drops_reposts(spark):
    posts = spark.createDataFrame([
        (1, "microblog", "amy", "a", 10, None, 1, 0), (2, "microblog", "amy", "b", 30, 9, 0, 0),
        (3, "microblog", "amy", "c", 20, None, 2, 1), (4, "forum", "amy", "d", 40, None, 0, 0),
    ], "post_id long, platform string, author string, body string, created_utc long, repost_of long, "
       "favorite_count long, repost_count long")
    got = [r["post_id"] for r in so.timeline_rows(posts, "amy", n=2).collect()]
    assert got == [3]


POSTS = ("post_id long, platform string, domain string, title string, body string, created_utc long, num_comments long, "
         "score long, upvote_ratio double, num_crossposts long, author string")
COMMENTS = "comment_id long, post_id long, position int, author string, body string, created_utc long"


def _forum(spark, folder):
    """Made-up posts and comments: one praised, one neutral, one without comments, one on the microblog a day later."""
    noon = 1_796_126_400
    posts = [(1, "forum", "self.stockpicks", "Buy ABCD", "", noon, 2, 5, 0.9, 0, "a"),
             (2, "forum", "self.stockpicks", "$ABCD again", "", noon + 60, 1, 1, 0.5, 0, "b"),
             (3, "forum", "self.stockpicks", "abcd?", "", noon + 120, 0, 1, 0.5, 0, "c"),
             (4, "microblog", "self.stockpicks", "ABCD", "", noon + 86_400, 1, None, None, None, "d")]
    comments = [(1, 1, 1, "x", "good", noon + 1), (2, 1, 2, "y", "good", noon + 2), (3, 2, 1, "x", "table", noon + 3),
                (4, 4, 1, "x", "good", noon + 4)]
    page = "<table><tr><th>Symbol</th></tr><tr><td>ABCD</td></tr></table>"
    tables = {"social_posts": (posts, POSTS), "post_comments": (comments, COMMENTS),
              "sentiment_lexicon": ([("good", 3.0)], "token string, valence double"),
              "index_pages": ([(1, None, page)], "page_id long, fetched_at timestamp, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_filter_keeps_forum_posts_with_an_opinion(spark, scratch):
    got = jobs.post_filter(spark, _forum(spark, scratch)).collect()
    assert [r["post_id"] for r in got] == [1]
    assert got[0]["post_sentiment"] > 0


def test_report_covers_the_newest_forum_day_and_keeps_neutral_posts(spark, scratch):
    tables = _forum(spark, scratch)
    report = {r["post_id"]: r for r in jobs.social_sentiment_report(spark, tables).collect()}
    assert sorted(report) == [1, 2, 3]
    assert report[1]["comment_sentiment_average"] > 0
    assert report[2]["comment_sentiment_average"] == report[3]["comment_sentiment_average"] == 0
    assert report[3]["latest_comment_date"] is None
    assert {r["ticker"] for r in report.values()} == {"ABCD"}
    assert [r["post_id"] for r in jobs.social_sentiment_report(spark, tables, opinionated=True).collect()] == [1]
