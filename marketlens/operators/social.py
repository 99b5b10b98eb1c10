"""Forum and microblog analytics: lexicon comment sentiment, symbol mentions.

Comment sentiment follows the rule-based scheme of Hutto and Gilbert (2014):
each token found in a valence lexicon contributes its valence, adjusted for
the words before it (intensifiers, negations), capitalisation and a
contrastive "but"; exclamation marks amplify the sum, which is squashed into
[-1, 1] as ``s / sqrt(s^2 + 15)``.  The lexicon is an input table, so scores
follow whatever word list the caller supplies.

Everything runs as built-in Spark expressions.  Context rules are evaluated
inside each comment's token array with higher-order functions, so tokens are
exploded only once, joined to the lexicon and summed per comment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import epoch_to_timestamp, utc_date_from_epoch
from marketlens.functions.labels import polarity_label

# Words that flip the valence of a lexicon word up to three tokens later.
NEGATIONS = (
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt", "dont", "hadnt", "hasnt", "havent",
    "isnt", "mightnt", "mustnt", "neither", "never", "no", "nobody", "none", "nope", "nor", "not", "nothing",
    "nowhere", "shouldnt", "wasnt", "werent", "without", "wont", "wouldnt",
)
# Intensifiers that raise the magnitude of the next lexicon word.
BOOSTERS_UP = (
    "absolutely", "amazingly", "completely", "considerably", "decidedly", "deeply", "enormously", "entirely",
    "especially", "exceptionally", "extremely", "fabulously", "greatly", "highly", "hugely", "incredibly",
    "intensely", "majorly", "more", "most", "particularly", "purely", "quite", "really", "remarkably", "so",
    "substantially", "thoroughly", "totally", "tremendously", "truly", "uber", "unbelievably", "unusually",
    "utterly", "very",
)
# Dampeners that lower it.
BOOSTERS_DOWN = (
    "almost", "barely", "hardly", "less", "little", "marginally", "occasionally", "partly", "scarcely", "slightly",
    "somewhat",
)

BOOST = 0.293            # magnitude added by an intensifier right before a word
BOOST_DECAY = (1.0, 0.95, 0.9)  # the same one, two and three words back
CAPS_BOOST = 0.733       # an all-caps word in otherwise mixed-case text
NEGATION_SCALE = -0.74   # applied to a word preceded by a negation
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAIM_STEP, EXCLAIM_MAX = 0.292, 4
NORMALIZE_ALPHA = 15.0

COMMENT_KEYS = ("comment_id", "post_id", "position", "created_utc")


def _in(values: tuple[str, ...], c: Column) -> Column:
    return F.array_contains(F.array(*[F.lit(v) for v in values]), c)


def _plain(word: Column) -> Column:
    """Lower-case word without apostrophes, for the negation test."""
    return F.regexp_replace(F.lower(word), "['’]", "")


def comment_tokens(body: Column) -> Column:
    """Whitespace tokens with leading and trailing punctuation removed;
    emoji and other symbols are kept as tokens."""
    raw = F.split(F.coalesce(body, F.lit("")), r"\s+")
    stripped = F.transform(raw, lambda w: F.regexp_replace(w, r"^\p{P}+|\p{P}+$", ""))
    return F.filter(stripped, lambda w: w != "")


def _is_caps(word: Column) -> Column:
    return (F.upper(word) == word) & (F.lower(word) != word)


def _booster_value(word: Column) -> Column:
    """+1 for an intensifier, -1 for a dampener, 0 otherwise."""
    return F.when(_in(BOOSTERS_UP, word), 1.0).when(_in(BOOSTERS_DOWN, word), -1.0).otherwise(0.0)


def _is_negation(word: Column) -> Column:
    """A negation word, or any contraction ending in n't."""
    plain = _plain(word)
    return F.coalesce(_in(NEGATIONS, plain) | (plain.endswith("nt") & word.contains("'")), F.lit(False))


def _token_context(words: Column, lowered: Column, mixed_case: Column, but_at: Column,
                   boosters: Column, negations: Column) -> Column:
    """Per token: its lower-case form and the multiplicative/additive context
    the lexicon valence needs (negation, intensifiers, caps, "but").

    ``boosters`` and ``negations`` hold each token's own booster value and
    negation flag, so every token looks at its three predecessors by index
    instead of re-testing their text: the work per comment stays linear in
    its length.  All arguments must be column references, not expressions,
    or the lambda would re-evaluate a whole-array expression per token."""
    def ctx(w, i):
        boost = F.lit(0.0)
        negated = F.lit(False)
        for d in (1, 2, 3):
            back = i - d + 1
            boost = boost + F.coalesce(F.when(i >= d, F.element_at(boosters, back)), F.lit(0.0)) * (
                BOOST * BOOST_DECAY[d - 1])
            negated = negated | F.coalesce(F.when(i >= d, F.element_at(negations, back)), F.lit(False))
        pos = i + 1
        but_scale = (F.when(but_at == 0, 1.0).when(pos < but_at, BUT_BEFORE)
                     .when(pos > but_at, BUT_AFTER).otherwise(1.0))
        return F.struct(F.element_at(lowered, pos).alias("token"),
                        (mixed_case & _is_caps(w)).alias("caps"),
                        boost.alias("boost"), negated.alias("negated"), but_scale.alias("but_scale"))

    return F.transform(words, ctx)


def _adjusted(valence: Column, ctx: Column) -> Column:
    sign = F.signum(valence)
    v = valence + F.when(ctx["caps"], sign * CAPS_BOOST).otherwise(0.0) + sign * ctx["boost"]
    v = F.when(ctx["negated"], v * NEGATION_SCALE).otherwise(v)
    return v * ctx["but_scale"]


def comment_polarity(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct ``comment_id``: the lexicon ``compound`` score in
    [-1, 1] (0 when no lexicon word occurs; NULL for a NULL body).

    Text is never shuffled: each landed row is tokenised and joined to the
    lexicon where it was read, and the per-comment sums are combined by a
    hash aggregation whose partial stage leaves one small numeric row per
    comment and partition.  Repeated deliveries of a comment are copies, so
    the sum over all copies is divided by the number of copies.  The lexicon
    is a word list; the planner broadcasts it when its measured size is under
    the broadcast threshold and sort-merges otherwise.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    prepared = comments.select(
        *COMMENT_KEYS, F.col("body").isNull().alias("_null_body"),
        (F.length(body) - F.length(F.regexp_replace(body, "!", ""))).alias("_bangs"),
        comment_tokens(F.col("body")).alias("_w"))
    lowered = prepared.select(*COMMENT_KEYS, "_null_body", "_bangs", "_w", F.transform("_w", F.lower).alias("_l"))
    per_token = lowered.select(
        *COMMENT_KEYS, "_null_body", "_bangs", "_w", "_l",
        (F.exists("_w", _is_caps) & ~F.forall("_w", lambda w: _is_caps(w) | (F.lower(w) == F.upper(w))))
        .alias("_mixed"),
        F.array_position("_l", "but").alias("_but"),
        F.transform("_l", _booster_value).alias("_boost"),
        F.transform("_l", _is_negation).alias("_neg"))
    context = _token_context(F.col("_w"), F.col("_l"), F.col("_mixed"), F.col("_but"), F.col("_boost"),
                             F.col("_neg"))
    with_ctx = per_token.select(*COMMENT_KEYS, "_null_body", "_bangs",
                                F.posexplode_outer(context).alias("_pos", "_t"))
    lex = lexicon.select(F.lower("token").alias("_tok"), F.col("valence").cast("double").alias("_valence"))
    joined = with_ctx.join(lex, F.col("_t.token") == F.col("_tok"), "left")
    copies = F.count(F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, 1))
    summed = joined.groupBy("comment_id").agg(
        F.first("post_id").alias("post_id"), F.first("position").alias("position"),
        F.first("created_utc").alias("created_utc"), F.first("_null_body").alias("_null_body"),
        F.first("_bangs").alias("_bangs"),
        (F.coalesce(F.sum(_adjusted(F.col("_valence"), F.col("_t"))), F.lit(0.0)) / copies).alias("_s"))
    s = F.col("_s")
    amplified = s + F.signum(s) * F.least(F.col("_bangs"), F.lit(EXCLAIM_MAX)) * EXCLAIM_STEP
    compound = amplified / F.sqrt(amplified * amplified + NORMALIZE_ALPHA)
    return summed.select(*COMMENT_KEYS, F.when(F.col("_null_body"), None).otherwise(compound).alias("compound"))


def comment_labels(polarity: DataFrame) -> DataFrame:
    """``polarity`` 1, -1 or 0 per comment from its compound score, with
    the comment's post and position kept for the per-post summary."""
    return polarity.select("comment_id", "post_id", "position", polarity_label("compound").alias("polarity"))


def post_sentiment(labelled: DataFrame, include_last: bool = False) -> DataFrame:
    """Per post: the sum of comment polarities over the number of comments.

    By default the post's last comment (highest position, then id) is left
    out of the sum but still counted, as the forum report has always done;
    ``include_last=True`` gives the plain mean.  A hash aggregation with
    partial sums, so a post with a huge thread is combined per partition
    before its single row is shuffled.
    """
    total = F.sum("polarity")
    n = F.count(F.lit(1))
    last = F.max_by("polarity", F.struct("position", "comment_id"))
    value = total if include_last else total - last
    return (labelled.groupBy("post_id")
            .agg((value.cast("double") / n).alias("post_sentiment"), n.cast("long").alias("num_comments")))


def latest_comment(comments: DataFrame) -> DataFrame:
    """Per post: the latest comment time, as epoch seconds and timestamp."""
    return (comments.groupBy("post_id").agg(F.max("created_utc").alias("latest_comment_utc"))
            .select("post_id", "latest_comment_utc", epoch_to_timestamp("latest_comment_utc").alias("latest_comment_at")))


def post_filter(posts: DataFrame, sentiment: DataFrame, domain: str = "self.stockpicks") -> DataFrame:
    """Forum posts of one link domain whose comment sentiment is not zero
    (posts without comments count as zero and are dropped)."""
    chosen = posts.where((F.col("platform") == "forum") & (F.col("domain") == domain)).select("post_id")
    return (chosen.join(sentiment, "post_id")
            .where(F.col("post_sentiment") != 0)
            .select("post_id", "post_sentiment"))


def day_end(as_of: str | dt.date | Column) -> Column:
    """Epoch seconds of 00:00 UTC on the day after ``as_of``."""
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return (F.unix_date(day.cast("date")).cast("long") + 1) * 86_400


def mention_tokens(text: Column) -> Column:
    """Distinct upper-cased runs of letters, digits and dots (a ``$`` cashtag
    prefix falls away since it is not part of a run)."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}.]+"), 0)
    return F.array_distinct(F.transform(runs, F.upper))


def post_mentions(posts: DataFrame, universe: DataFrame, as_of: str | dt.date | Column = "2026-12-31",
                  hours: int = 24, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (post, symbol) for posts created in the ``hours`` before
    the end of ``as_of`` (UTC) whose title or body names a universe symbol.

    The time filter reaches the Parquet scan.  Each post's tokens are made
    distinct before the explode, so repeated mentions cost nothing.
    """
    end = day_end(as_of)
    recent = posts.where((F.col("created_utc") >= end - hours * 3600) & (F.col("created_utc") < end))
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("body", F.lit("")))
    tokens = recent.select("post_id", *keep, F.explode(mention_tokens(text)).alias("symbol"))
    symbols = universe.select("symbol").distinct()
    return tokens.join(symbols, "symbol").select("post_id", "symbol", *keep)


REPORT_POST_FIELDS = ("num_comments", "score", "upvote_ratio", "created_utc", "domain", "num_crossposts", "author")


def post_report(posts: DataFrame, comments: DataFrame, lexicon: DataFrame, universe: DataFrame,
                as_of: str | dt.date | Column = "2026-12-31", include_last: bool = False) -> DataFrame:
    """Per (forum post, mentioned symbol) of the last day: the post's
    figures, its comment sentiment (0 without comments) and latest comment,
    ordered by latest comment (oldest first, none last), post and symbol.

    Comments are cut to the reported posts with a semi-join before any
    scoring, so the lexicon work covers one day's threads, not the archive.
    """
    forum = posts.where(F.col("platform") == "forum")
    mentions = post_mentions(forum, universe, as_of, keep=REPORT_POST_FIELDS)
    threads = comments.join(mentions.select("post_id").distinct(), "post_id", "left_semi")
    sentiment = post_sentiment(comment_labels(comment_polarity(threads, lexicon)), include_last)
    latest = latest_comment(threads)
    joined = (mentions.join(sentiment.select("post_id", "post_sentiment"), "post_id", "left")
              .join(latest, "post_id", "left"))
    return (joined.select(
        F.col("symbol").alias("ticker"), "post_id", "num_comments",
        F.coalesce("post_sentiment", F.lit(0.0)).alias("comment_sentiment_average"),
        utc_date_from_epoch("latest_comment_utc").alias("latest_comment_date"),
        "score", "upvote_ratio", utc_date_from_epoch("created_utc").alias("date"), "domain", "num_crossposts",
        "author", epoch_to_timestamp("created_utc").alias("timestamp"),
        F.col("latest_comment_at").alias("commentdate"))
        .orderBy(F.col("commentdate").asc_nulls_last(), "post_id", "ticker"))


def timeline_rows(posts: DataFrame, user: str, n: int = 200) -> DataFrame:
    """A microblog user's ``n`` latest messages (ties: larger id first) with
    the reposts among them dropped afterwards, so fewer than ``n`` may
    remain: text, favourite and repost counts, creation time."""
    own = posts.where((F.col("platform") == "microblog") & (F.col("author") == user))
    latest = own.orderBy(F.col("created_utc").desc(), F.col("post_id").desc()).limit(n)
    return (latest.where(F.col("repost_of").isNull())
            .select("post_id", F.col("author").alias("user"), F.col("body").alias("text"), "favorite_count",
                    F.col("repost_count").alias("retweet_count"),
                    epoch_to_timestamp("created_utc").alias("created_at")))
