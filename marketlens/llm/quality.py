"""Quality grades of texts by ordinal regression.

One weight per hashed text feature gives every document a score; ordered
thresholds on the score separate the grades (a cumulative-link model with the
logistic link).  The same weights serve all thresholds, so few examples of
the rarer grades suffice.  The model yields the expected grade and the
probability of each grade or better, by which documents are selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
SYMBOLS = re.compile(rb"[!-/:-@\[-`{-~]+")
CACHED_WORDS = 200_000


def _bucket(name: bytes) -> int:
    return crc32(name) % BUCKETS


class Features(dict):
    """What a word's bytes tell: its kind (0 plain, 1 with a run of symbols,
    2 all capitals) and the buckets of its letters in lower case, of their
    start, and of each run of symbols.  Starts anew when full, to bound its
    memory."""

    def __missing__(self, word: bytes) -> tuple[int, tuple[int, ...]]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        letters = SYMBOLS.sub(b" ", word).strip().lower()
        runs = SYMBOLS.findall(word)
        names = [b"word " + letters, *(b"symbols " + run for run in runs)]
        if len(letters) > 5:
            names.append(b"start " + letters[:5])
        kind = 1 if max(map(len, runs), default=0) > 1 or not letters else 2 * (word.upper() == word != word.lower())
        found = self[word] = kind, tuple(map(_bucket, names))
        return found


_features = Features()


def buckets_of(text: str | None) -> np.ndarray:
    """The distinct feature buckets of a whole text; none without words.

    Besides the words there is one feature each for the share of words that
    are new, that carry symbol runs and that are all capitals, in tenths, and
    one for the magnitude of the length.
    """
    words = text.encode().split() if text else []
    if not words:
        return np.zeros(0, dtype=np.int32)
    distinct = set(words)
    kinds, found = zip(*map(_features.__getitem__, distinct))
    shares = {b"new": len(distinct) / len(words), b"symbols": kinds.count(1) / len(kinds),
              b"capitals": kinds.count(2) / len(kinds)}
    whole = [_bucket(b"share %s %d" % (name, round(10 * share))) for name, share in shares.items()]
    whole.append(_bucket(b"length %d" % len(words).bit_length()))
    return np.array(sorted(set(whole).union(*found)), dtype=np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class OrdinalModel:
    """``weights`` per bucket and ascending ``thresholds`` between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade above k) for each score and threshold k; never rising with k."""
        return _sigmoid(scores[:, None] - self.thresholds)


def fit(documents: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 200, penalty: float = 1e-3,
        least: int = 10) -> OrdinalModel:
    """Maximum likelihood by Adam over all examples.

    Features in fewer than ``least`` documents get no weight: a word seen
    once says nothing about the next text.
    """
    counts = np.bincount(np.concatenate([*documents, np.zeros(0, np.int32)]), minlength=BUCKETS)
    used = np.flatnonzero(counts >= least)
    column = np.full(BUCKETS, -1, dtype=np.int64)
    column[used] = np.arange(len(used))
    row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    col = column[np.concatenate([*documents, np.zeros(0, np.int32)])]
    row, col = row[col >= 0], col[col >= 0]
    n = len(documents)
    # Thresholds are the first one and positive steps from there, so they stay in order.
    above = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    base = -np.log(above / (1 - above))
    params = np.concatenate([np.zeros(len(used)), [base[0]], np.log(np.maximum(np.diff(base), 1e-2))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    lower = np.maximum(grades - 1, 0)
    upper = np.minimum(grades, n_grades - 2)
    for step in range(1, steps + 1):
        w, t = params[:len(used)], params[len(used):]
        thresholds = t[0] + np.concatenate([[0.0], np.cumsum(np.exp(t[1:]))])
        scores = np.bincount(row, weights=w[col], minlength=n)
        # P(grade) = below(upper threshold) - below(lower threshold).
        below_upper = np.where(grades < n_grades - 1, _sigmoid(thresholds[upper] - scores), 1.0)
        below_lower = np.where(grades > 0, _sigmoid(thresholds[lower] - scores), 0.0)
        slope_upper, slope_lower = below_upper * (1 - below_upper), below_lower * (1 - below_lower)
        chance = np.maximum(below_upper - below_lower, 1e-12)
        d_score = (slope_upper - slope_lower) / chance / n
        d_threshold = (np.bincount(upper, weights=-slope_upper / chance / n, minlength=n_grades - 1)
                       + np.bincount(lower, weights=slope_lower / chance / n, minlength=n_grades - 1))
        from_here = np.cumsum(d_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(col, weights=d_score[row], minlength=len(used)) + penalty * w,
                                   [from_here[0]], from_here[1:] * np.exp(t[1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = params[:len(used)]
    t = params[len(used):]
    return OrdinalModel(weights.astype(np.float32), t[0] + np.concatenate([[0.0], np.cumsum(np.exp(t[1:]))]))


def train(docs: DataFrame, ratings: DataFrame, grade: str, n_grades: int, max_examples: int = 12_000,
          id_column: str = "doc_id", text: str = "text") -> OrdinalModel | None:
    """Fit the model on rated documents; None if they don't have two different grades.

    ``grade`` is an SQL expression over ``ratings``; NULL grades are left out, and a
    document rated several times counts with its lowest grade.  At most
    ``max_examples`` documents are used, those with the smallest hashed ids,
    so the model is fitted on a bounded number of rows at any corpus size.
    """
    rated = (ratings.select(id_column, F.expr(grade).alias("grade")).filter("grade IS NOT NULL")
             .groupBy(id_column).agg(F.min("grade").alias("grade"))
             .orderBy(F.xxhash64(id_column), id_column).limit(max_examples))

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "buckets": [buckets_of(t).tobytes() for t in batch[text]]})

    # One text per rated id, so that repeated rows don't raise the number of examples.
    examples = (docs.select(id_column, text).join(rated, id_column)
                .groupBy(id_column).agg(F.min("grade").alias("grade"), F.min(text).alias(text))
                .select("grade", text).mapInPandas(featurise, "grade int, buckets binary").toPandas())
    if examples["grade"].nunique() < 2:
        return None
    # Rows arrive in any order; sorting makes the fit repeatable.
    examples = examples.sort_values(["grade", "buckets"])
    documents = [np.frombuffer(b, dtype=np.int32) for b in examples["buckets"]]
    return fit(documents, examples["grade"].to_numpy(dtype=np.int64), n_grades)


def grade_documents(docs: DataFrame, model: OrdinalModel | None, least_grade: int, least_chance: float = 0.5,
                    text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``expected_grade``, ``tail_probability``
    (of ``least_grade`` or better) and ``kept``, true if that is at least
    ``least_chance``.

    A text without words has no features and gets the grade that the
    thresholds give to a score of zero.  Existing columns of these names are
    replaced.  Every row is graded, whole.  Without a model nothing speaks
    against any document: grades are NULL and all are kept.
    """
    columns = [c for c in docs.columns if c not in ("expected_grade", "tail_probability", "kept")]
    if model is None:
        unknown = F.lit(None).cast("double")
        return docs.select(*columns, unknown.alias("expected_grade"), unknown.alias("tail_probability"),
                           F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        own = shared.value
        scores = np.array([own.weights[buckets_of(t)].sum(dtype=np.float64) for t in texts])
        tails = own.tails(scores)
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, least_grade - 1]})

    return (docs.withColumn("__graded", graded(text))
            .select(*columns, "__graded.*", (F.col("__graded.tail_probability") >= least_chance).alias("kept")))


# Grades of the rated documents: abusive, poor, good.
GRADE = "CASE WHEN toxic = 1 THEN 0 WHEN quality = 0 THEN 1 WHEN quality = 1 THEN 2 END"
GOOD = 2
