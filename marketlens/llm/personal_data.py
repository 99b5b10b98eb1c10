"""Personal data in texts, by fixed patterns and by weak supervision.

Fixed patterns find well-formed e-mail addresses, network addresses, card and
phone numbers.  For everything that only resembles them (a card number with a
wrong digit, an unusual phone number) no labels exist.  Labelers vote on each
such candidate instead: patterns, gazetteers and the words around it, each
right more often than not.  Expectation-maximisation finds from their
agreement how reliable each labeler is and how likely each candidate is
personal.  A classifier of span features is trained on these probabilities
and decides which candidates are added.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import let, staged

KINDS = ("email", "ip", "card", "phone")
# An address or number starts where a run of its characters starts, or where the last match ended.
# Possessive repeats keep the search linear and its stack flat on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = (r"[^\s@|\"'<>()]{1,64}+@[^\s@|\"'<>()]{2,64}+"
             r"|\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+")
# Words beside personal data, and words beside other numbers, in the corpus's languages.
CUES = ("call", "phone", "tel", "mobile", "fax", "mail", "contact", "card", "visa", "address", "host", "telefon",
        "karte", "adresse", "kontakt", "carte", "courriel", "correo", "tarjeta", "contacto", "llamar")
OTHER_CUES = ("version", "isbn", "issn", "doi", "order", "invoice", "page", "part", "section", "copyright", "license",
              "token", "key", "hash", "commit", "build", "seite", "seiten", "rechnung", "facture", "factura")
# First digits of payment cards, and international dialling codes.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6[05])"
DIALLING = r"^\+(1|33|34|44|49|39|31|32|41|43)\b"
# Matches per block of running totals, and characters per cell of spans.
BLOCK, CELL = 64, 2048
SPANS = "array<struct<kind:int,start:int,end:int>>"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _well_formed(kind: str, span: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(span, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda part: F.lpad(part, 3, "0").between("000", "255") & (F.length(part) <= 3))
    if kind == "card":
        return F.length(_digits(span)).between(13, 19) & F.call_function("luhn_check", _digits(span))
    if kind == "phone":
        return F.length(_digits(span)).between(9, 15)
    return F.lit(True)


def running_totals(sizes: Column) -> Column:
    """The sum of the values up to and with each place.

    Sums of whole blocks are added up first, so that a place adds only those
    of its own block and thousands of matches in a text cost little.
    """

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda sum_, size: sum_ + size)

    def placed(before: Column) -> Column:
        return F.transform(sizes, lambda _, k: F.get(before, F.floor(k / BLOCK).cast("int")) + total(
            F.slice(sizes, k - k % BLOCK + 1, k % BLOCK + 1)))

    starts = F.sequence(F.lit(0), F.greatest(F.size(sizes) - 1, F.lit(0)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: total(F.slice(sizes, start + 1, F.lit(BLOCK))))
    return let(blocks, lambda b: let(F.transform(b, lambda _, k: total(F.slice(b, F.lit(1), k))), placed))


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern: ``span``, ``start``, ``end`` (code points, end
    exclusive), ``before`` and ``after``, the text up to the neighbouring
    matches.  Matches and the gaps between them add up to the text, which
    gives the positions."""

    def placed(gaps: Column, matches: Column) -> Column:
        sizes = F.transform(matches, lambda m, k: F.length(F.get(gaps, k)) + F.length(m))
        return let(let(sizes, running_totals), lambda ends: F.transform(matches, lambda m, k: F.struct(
            m.alias("span"), (F.get(ends, k) - F.length(m)).alias("start"), F.get(ends, k).alias("end"),
            F.get(gaps, k).alias("before"), F.get(gaps, k + 1).alias("after"))))

    return let(F.split(text, pattern, -1), lambda gaps: let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: placed(gaps, matches)))


def _fixed(text: Column, number: int, kind: str) -> Column:
    hits = F.filter(located(text, PATTERNS[kind]), lambda m: _well_formed(kind, m["span"]))
    spans = F.transform(hits, lambda m: F.struct(F.lit(number).alias("kind"), m["start"].alias("start"),
                                                 m["end"].alias("end")))
    return F.when(F.contains(text, F.lit({"email": "@", "phone": "+"}.get(kind, ""))), spans)


def fixed_spans(text: Column) -> Column:
    """Well-formed personal data as ``kind`` (place in ``KINDS``), ``start`` and ``end``, in that order."""
    none = F.array().cast(SPANS)
    return F.when(F.rlike(text, F.lit("[0-9@]")), F.sort_array(F.concat(
        *[F.coalesce(_fixed(text, number, kind), none) for number, kind in enumerate(KINDS)]))).otherwise(none)


def by_cell(spans: Column) -> Column:
    """The spans that reach into each stretch of ``CELL`` characters, one list per stretch."""
    last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.floor(last / CELL).cast("int")), lambda cell: F.filter(
        spans, lambda s: (s["start"] < (cell + 1) * CELL) & (cell * CELL < s["end"])))


def overlaps(cells: Column, span: Column) -> Column:
    """Whether ``span`` shares a character with a span of ``by_cell``; only those nearby are compared."""
    own = F.sequence(F.floor(span["start"] / CELL).cast("int"), F.floor((span["end"] - 1) / CELL).cast("int"))
    return F.exists(own, lambda cell: F.coalesce(F.exists(
        F.get(cells, cell), lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"])), F.lit(False)))


def _vote(personal: Column, other: Column) -> Column:
    return F.when(other, "-").when(personal, "+").otherwise("0")


def _judged(match: Column, fixed: Column) -> Column:
    """The votes on a candidate, one character per labeler, and its features; ``fixed`` is by cell."""
    span, digits = match["span"], _digits(match["span"])
    near = F.lower(F.right(match["before"], F.lit(30)))
    last, following = F.right(match["before"], F.lit(1)), F.left(match["after"], F.lit(1))
    mail = F.contains(span, F.lit("@"))
    kind = (F.when(mail, 0).when(F.rlike(span, F.lit(r"^[0-9]+(\.[0-9]+){3}$")), 1)
            .when(F.length(digits) >= 13, 2).otherwise(3))
    votes = F.concat(
        # Patterns: well-formed data, and the length that such data has.
        _vote(overlaps(fixed, match), F.lit(False)),
        _vote(mail | F.length(digits).between(9, 19), ~mail & ~F.length(digits).between(8, 19)),
        # Gazetteers: card issuers and dialling codes.
        _vote(F.rlike(span, F.lit(ISSUERS)) & (F.length(digits) >= 13) | F.rlike(span, F.lit(DIALLING)),
              F.rlike(span, F.lit("^0{3}"))),
        # Context: words before the candidate, and whether it stands by itself.
        _vote(F.rlike(near, F.lit(rf"\b({'|'.join(CUES)})\b")), F.rlike(near, F.lit(rf"\b({'|'.join(OTHER_CUES)})\b"))),
        _vote(F.rlike(last, F.lit(r"^\s?$")), F.rlike(last, F.lit(r"[\p{L}0-9=\"'#/_]"))
              | F.rlike(following, F.lit(r"[\p{L}0-9\"'/_]"))))
    features = F.array(
        F.concat(F.lit("kind "), kind.cast("string")),
        F.concat(F.lit("digits "), F.least(F.length(digits), F.lit(24)).cast("string")),
        F.concat(F.lit("marks "), F.left(F.regexp_replace(span, r"[\p{L}0-9]+", ""), F.lit(3))),
        F.concat(F.lit("before "), F.when(F.rlike(last, F.lit(r"\p{L}")), "a").otherwise(last)),
        F.concat(F.lit("after "), F.when(F.rlike(following, F.lit(r"\p{L}")), "a").otherwise(following)))
    return F.struct(kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end"),
                    votes.alias("votes"), features.alias("features"))


def candidates(text: Column, fixed: Column) -> Column:
    """Everything that resembles personal data, with votes and features."""
    found = let(by_cell(fixed), lambda cells: F.transform(located(text, CANDIDATE), lambda m: _judged(m, cells)))
    return F.when(F.rlike(text, F.lit("[0-9@]")), found)


@dataclass
class SpanClassifier:
    """``weights``: log-odds of each feature; ``bias``: of personal data as such."""

    weights: dict[str, float]
    bias: float
    reliabilities: list[float]

    def chance(self, features: Column) -> Column:
        if not self.weights:
            return F.lit(0.0)
        table = F.create_map(*[F.lit(x) for pair in sorted(self.weights.items()) for x in pair])
        score = F.aggregate(features, F.lit(self.bias),
                            lambda total, name: total + F.coalesce(F.element_at(table, name), F.lit(0.0)))
        return 1 / (1 + F.exp(-score))


def reliabilities(votes: dict[str, int], rounds: int = 50) -> tuple[list[float], dict[str, float]]:
    """How often each labeler is right when it votes, and how likely each
    pattern of votes is personal data, by expectation-maximisation.

    Labelers start as right in 7 of 10 cases and never count as worse than
    chance, so that the classes keep their meaning.
    """
    n_labelers = len(next(iter(votes), ""))
    right, prior, chance = [0.7] * n_labelers, 0.5, {}
    for _ in range(rounds):
        for pattern in votes:
            odds = log(prior / (1 - prior)) + sum(
                (1 if vote == "+" else -1) * log(r / (1 - r)) for vote, r in zip(pattern, right) if vote != "0")
            chance[pattern] = 1 / (1 + exp(-odds))
        total = sum(votes.values())
        prior = (1 + sum(n * chance[p] for p, n in votes.items())) / (2 + total)
        for k in range(n_labelers):
            agreed = sum(n * (chance[p] if p[k] == "+" else 1 - chance[p]) for p, n in votes.items() if p[k] != "0")
            voted = sum(n for p, n in votes.items() if p[k] != "0")
            right[k] = min(0.98, max(0.55, (7 + agreed) / (10 + voted)))
    return right, chance


def train(found: DataFrame) -> SpanClassifier:
    """Fit the labelers' reliabilities, then the span classifier, on all ``candidates``.

    Candidates are counted by votes and features, of which there are few
    different ones at any corpus size; only these counts reach the driver.
    """
    spans = found.select(F.explode("candidates").alias("c"))
    votes = {r["votes"]: r["n"] for r in spans.groupBy("c.votes").agg(F.count("*").alias("n")).collect()}
    right, chance = reliabilities(votes)
    counts = (spans.select("c.votes", F.explode("c.features").alias("feature"))
              .groupBy("votes", "feature").agg(F.count("*").alias("n")).collect())
    personal, other = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for row in counts:
        personal[row["feature"]] += row["n"] * chance[row["votes"]]
        other[row["feature"]] += row["n"] * (1 - chance[row["votes"]])
    yes = 1 + sum(n * chance[p] for p, n in votes.items())
    no = 1 + sum(n * (1 - chance[p]) for p, n in votes.items())
    weights = {name: log(personal[name] / yes) - log(other[name] / no) for name in sorted({r["feature"] for r in counts})}
    return SpanClassifier(weights, log(yes / no), right)


def _named(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"),
                                                                s["end"].cast("string"))), ",")


def find(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text",
         least_chance: float = 0.9) -> DataFrame:
    """Personal data in every document.

    Returns one row per row of ``docs``: the id, ``base`` and ``spans``
    (arrays of kind, start and end in code points, in that order), and both
    written out as ``base_text`` and ``spans_text``.  ``base`` holds what the
    fixed patterns find; ``spans`` adds candidates that don't overlap it and
    that the trained classifier gives at least ``least_chance``.  A NULL text
    counts as empty and has no spans.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = staged(spark, docs.select(F.col(id_column), let(fixed_spans(whole), lambda fixed: F.struct(
        fixed.alias("base"), candidates(whole, fixed).alias("candidates"))).alias("f")).select(id_column, "f.*"),
        "candidates")
    model = train(found)
    added = let(by_cell(F.col("base")), lambda cells: F.filter(
        "candidates", lambda c: (model.chance(c["features"]) >= least_chance) & ~overlaps(cells, c)))
    plain = F.transform(added, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"),
                                                  c["end"].alias("end")))
    spans = F.sort_array(F.concat("base", F.coalesce(plain, F.array().cast(SPANS))))
    return (found.withColumn("spans", spans)
            .select(id_column, "base", "spans", _named(F.col("base")).alias("base_text"),
                    _named(F.col("spans")).alias("spans_text")))
