"""Forum sentiment jobs over landed posts, comments and a valence lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import social as so
from marketlens.plans.sql import NEWEST_PAGE_CTE, UNIVERSE_CTE
from marketlens.session import fresh_path
from marketlens.sources import html as html_src
from marketlens.sources.sinks import table_replace
from marketlens.sources.tables import Tables

DEFAULT_AS_OF = "2026-12-31"
DEFAULT_DOMAIN = "self.stockpicks"

LATEST_COMMENT_SQL = """
SELECT post_id, max(created_utc) AS latest_comment_utc, to_timestamp(max(created_utc)) AS latest_comment_at
FROM post_comments GROUP BY post_id"""

# Posts created in the 24 hours before the end of 2026-12-31 (UTC) naming a
# member of the newest page: runs of letters, digits and dots, upper-cased.
POST_MENTIONS_SQL = "WITH" + UNIVERSE_CTE + "," + NEWEST_PAGE_CTE + r""",
recent AS (
  SELECT post_id, coalesce(title, '') || ' ' || coalesce(body, '') AS text FROM social_posts
  WHERE created_utc >= epoch(TIMESTAMPTZ '2027-01-01 00:00:00+00') - 86400
    AND created_utc < epoch(TIMESTAMPTZ '2027-01-01 00:00:00+00')),
tokens AS (SELECT DISTINCT post_id, upper(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}.]+'))) AS symbol FROM recent)
SELECT post_id, symbol FROM tokens
WHERE symbol IN (SELECT symbol FROM universe WHERE page_id = (SELECT page_id FROM newest_page))
"""

TIMELINE_ROWS_SQL = """
WITH own AS (
  SELECT * FROM social_posts WHERE platform = 'microblog' AND author = 'value_desk35'
  ORDER BY created_utc DESC, post_id DESC LIMIT 200)
SELECT post_id, author AS "user", body AS text, favorite_count, repost_count AS retweet_count,
       to_timestamp(created_utc) AS created_at
FROM own WHERE repost_of IS NULL"""


def _comment_polarity(t: Tables) -> DataFrame:
    return so.comment_polarity(t.post_comments, t.sentiment_lexicon)


def comment_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon compound score of every distinct comment."""
    return _comment_polarity(Tables(spark, tables_dir))


def polarity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return so.comment_labels(_comment_polarity(Tables(spark, tables_dir))).select("comment_id", "polarity")


def post_sentiment(spark: SparkSession, tables_dir: str, include_last: bool = False) -> DataFrame:
    labels = so.comment_labels(_comment_polarity(Tables(spark, tables_dir)))
    return so.post_sentiment(labels, include_last)


def latest_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return so.latest_comment(Tables(spark, tables_dir).post_comments)


def post_filter(spark: SparkSession, tables_dir: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    t = Tables(spark, tables_dir)
    # Only the comments of the chosen posts are scored.
    chosen = t.social_posts.where((F.col("platform") == "forum") & (F.col("domain") == domain)).select("post_id")
    comments = t.post_comments.join(chosen, "post_id", "left_semi")
    sentiment = so.post_sentiment(so.comment_labels(so.comment_polarity(comments, t.sentiment_lexicon)))
    return so.post_filter(t.social_posts, sentiment, domain)


def post_mentions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return so.post_mentions(t.social_posts, html_src.latest_universe(t.index_pages), as_of)


def post_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return so.post_report(t.social_posts, t.post_comments, t.sentiment_lexicon,
                          html_src.latest_universe(t.index_pages), as_of)


def social_sentiment_report(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                            output: str | None = None, opinionated: bool = False) -> DataFrame:
    """The daily report of forum posts that mention symbols.

    Without ``as_of`` it covers the newest UTC day that has forum posts.  With
    ``opinionated`` it leaves out posts whose comments carry no sentiment
    either way.  A ``run_date`` column stamps the day reported.
    """
    t = Tables(spark, tables_dir)
    if as_of is None:
        newest = t.social_posts.where(F.col("platform") == "forum").agg(F.max("created_utc")).scalar()
        day = F.date_from_unix_date(F.floor(newest / 86_400).cast("int"))
    else:
        day = F.lit(as_of).cast("date")
    report = so.post_report(t.social_posts, t.post_comments, t.sentiment_lexicon,
                            html_src.latest_universe(t.index_pages), day)
    if opinionated:
        report = report.where(F.col("comment_sentiment_average") != 0)
    return table_replace(report.withColumn("run_date", day), output or fresh_path(spark, "social_report"))


def timeline_rows(spark: SparkSession, tables_dir: str, user: str = "value_desk35", n: int = 200) -> DataFrame:
    return so.timeline_rows(Tables(spark, tables_dir).social_posts, user, n)
