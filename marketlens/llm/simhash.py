"""Near-duplicate groups by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word
shingles.  Fingerprints that differ in few bits are linked, and linked
documents form one group.

To find the links without comparing every pair, the 64 bits are cut into
``radius + 2`` blocks: fingerprints within the radius agree on at least two
whole blocks, so each fingerprint is filed once under every pair of blocks
and compared only with those filed beside it.  The comparison is bit-sliced:
the fingerprints of a file are stored as bit planes, distances grow in
bitwise counters for all of them at once, and a block of 64 fingerprints is
abandoned as soon as every distance in it has passed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import staged
from marketlens.llm.components import connected_components

SEED = 42
BITS = 64
FILE_ROWS = 8192
BLOCK_ROWS = 1024
QUERIES = 256


def bit_majorities(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One fingerprint per run of ``lengths`` hashes: the bits that over half
    of the run's hashes have set.  An empty run gives zero."""
    out = np.zeros(len(lengths), dtype=np.uint64)
    full = lengths > 0
    if not full.any():
        return out
    lengths = lengths[full]
    starts = np.cumsum(lengths) - lengths
    # Eight one-byte counters share a word; a piece of 255 hashes can't overflow them.
    pieces = -(-lengths // 255)
    first = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(first, pieces)
    cuts = np.repeat(starts, pieces) + 255 * within
    lanes = np.uint64(0x0101010101010101)
    found = np.zeros(len(lengths), dtype=np.uint64)
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & lanes, cuts)
        counts = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            over = 2 * counts[:, byte] > lengths
            found |= over.astype(np.uint64) << np.uint64(8 * byte + k)
    out[full] = found
    return out


def fingerprints(texts: pd.Series, shingle: int) -> np.ndarray:
    """SimHash of each text (A-Z lower-cased) over its ``shingle``-word runs."""
    digest = xxhash.xxh64_intdigest
    out = []
    hashes, lengths, held = [], [], 0

    def close() -> None:
        flat = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        out.append(bit_majorities(flat, np.array(lengths, dtype=np.int64)))

    for text in texts:
        words = text.encode().lower().split() if text else []
        if len(words) <= shingle:
            runs = [b" ".join(words)] if words else []
        else:
            runs = map(b" ".join, zip(*[words[k:] for k in range(shingle)]))
        own = np.array([digest(run, SEED) for run in runs], dtype=np.uint64)
        hashes.append(own)
        lengths.append(len(own))
        held += len(own)
        if held > 1 << 19:
            close()
            hashes, lengths, held = [], [], 0
    close()
    return np.concatenate(out)


def with_fingerprint(docs: DataFrame, text: str, columns: list[str], shingle: int) -> DataFrame:
    """``columns`` of every row and its ``fingerprint`` as a signed long."""
    schema = docs.select(*columns).schema.add("fingerprint", "long")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch[columns].copy()
            rows["fingerprint"] = fingerprints(batch["__text"], shingle).view(np.int64)
            yield rows

    return docs.select(*columns, F.col(text).alias("__text")).mapInPandas(run, schema)


def planes_of(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row ``b`` packs bit ``b`` of every fingerprint, 64 to a word."""
    padded = np.zeros(-(-len(prints) // 64) * 64, dtype="<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def near(queries: np.ndarray, planes: np.ndarray, radius: int, ignored: np.ndarray | None = None) -> np.ndarray:
    """For each query a packed row of the fingerprints within ``radius`` bits.

    The distances live in binary counters of one bit plane per digit; a
    carry out of the top digit, or a count above the radius, marks a
    fingerprint as too far for good.  Words of 64 fingerprints that are too
    far from all queries are abandoned.  ``ignored`` marks, in rows like the
    result's, fingerprints that count as too far from the start.
    """
    digits = max(1, radius.bit_length())
    spare = (1 << digits) - 1 - radius
    shape = (len(queries), planes.shape[1])
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    # Counters start at the spare count, so that passing the radius overflows.
    counter = [np.full(shape, full if spare >> d & 1 else 0, dtype=np.uint64) for d in range(digits)]
    far = np.zeros(shape, dtype=np.uint64) if ignored is None else ignored.copy()
    open_words = np.arange(shape[1])
    for b in range(BITS):
        asked = (np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1)))[:, None]
        carry = asked ^ planes[b][open_words]
        for digit in counter:
            carry, digit[:] = digit & carry, digit ^ carry
        far |= carry
        if b % 8 == 7 and not (within := (far != full).any(axis=0)).all():
            open_words, far = open_words[within], np.compress(within, far, axis=1)
            counter = [np.compress(within, digit, axis=1) for digit in counter]
            if not len(open_words):
                break
    hits = np.zeros(shape, dtype=np.uint64)
    hits[:, open_words] = ~far
    return hits


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within the radius
    do, one per member of a group instead of one per pair."""
    planes = planes_of(prints)
    n = len(prints)
    valid = np.packbits(np.arange(planes.shape[1] * 64) < n, bitorder="little").view("<u8")

    def hits_of(rows: np.ndarray) -> np.ndarray:
        # Each is at distance zero from itself, which would keep its word from being abandoned.
        own = np.zeros((len(rows), planes.shape[1]), dtype=np.uint64)
        own[np.arange(len(rows)), rows // 64] = np.uint64(1) << (rows % 64).astype(np.uint64)
        return near(prints[rows], planes, radius, own | ~valid) | own

    hits = np.concatenate([hits_of(np.arange(i, min(i + QUERIES, n))) for i in range(0, n, QUERIES)])
    linked = np.flatnonzero(np.bitwise_count(hits).sum(axis=1) > 1)
    seen = np.zeros(n, dtype=bool)
    unseen = valid.copy()
    members, heads = [], []
    for i in linked:
        if seen[i]:
            continue
        frontier = np.array([i])
        while len(frontier):
            seen[frontier] = True
            np.bitwise_and.at(unseen, frontier // 64, ~(np.uint64(1) << (frontier % 64).astype(np.uint64)))
            reached = np.bitwise_or.reduce(hits[frontier], axis=0) & unseen
            where = np.flatnonzero(reached)
            bits = np.unpackbits(reached[where].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, bit = np.nonzero(bits)
            frontier = where[row] * 64 + bit
            members.append(frontier)
            heads.append(np.full(len(frontier), i))
    if not members:
        return prints[:0], prints[:0]
    return prints[np.concatenate(heads)], prints[np.concatenate(members)]


def _compare_files(radius: int):
    """Compare the fingerprints of each file, several small files at once."""

    def links(prints: np.ndarray) -> pd.DataFrame:
        a, b = spanning_links(np.unique(prints).view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.zeros((0, 2), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([rest, batch[["file", "fingerprint"]].to_numpy(dtype=np.int64)])
            ends = np.append(np.flatnonzero(np.diff(rows[:, 0])) + 1, len(rows))
            start = 0
            for k in range(len(ends) - 1):  # the last file may go on in the next batch
                if k + 1 == len(ends) - 1 or ends[k + 1] - start > BLOCK_ROWS:
                    yield links(rows[start:ends[k], 1])
                    start = ends[k]
            rest = rows[start:]
        if len(rest):
            yield links(rest[:, 1])

    return run


def near_links(prints: DataFrame, radius: int, file_rows: int = FILE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  A file with more
    than ``file_rows`` fingerprints is divided by hash and every two parts
    are compared in a task of their own, so no task holds more than two.
    """
    blocks = radius + 2
    edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
    masks = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(blocks)]
    keys = [masks[i] | masks[j] for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in keys]
    filed = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(signed)
    ])).alias("file"))
    shared = (filed.groupBy("file").agg(F.count("*").alias("n")).filter("n > 1")
              .select("file", F.ceil(F.col("n") / file_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    whole = F.col("parts") == 1
    pairs = F.when(whole, F.array(F.col("file"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("file", F.least(part, other), F.greatest(part, other))))
    tasks = (filed.join(shared, "file")
             .select("fingerprint", F.explode(pairs).alias("file"))
             .repartition("file").sortWithinPartitions("file"))
    return tasks.mapInPandas(_compare_files(radius), "a long, b long")


def _grouped(spark: SparkSession, docs: DataFrame, columns: list[str], text: str, shingle: int,
             radius: int) -> DataFrame:
    """``columns`` of every row, its ``fingerprint`` and the ``root`` fingerprint of its group."""
    prints = staged(spark, with_fingerprint(docs, text, columns, shingle), "fingerprints")
    links = near_links(prints.select("fingerprint").distinct(), radius)
    roots = connected_components(spark, links).withColumnRenamed("node", "fingerprint")
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id that can be reached over
    fingerprints at most ``radius`` bits apart.  NULL and empty texts have
    fingerprint zero and are linked like any other.  Repeated rows stay
    repeated; a NULL id is kept, and a group of NULL ids alone has a NULL
    component.  Other columns of ``docs`` are not read.
    """
    grouped = staged(spark, _grouped(spark, docs, [id_column], text, shingle, radius), "grouped")
    # Written first, so that the join below can split the rows of a very large group.
    smallest = staged(spark, grouped.groupBy("root").agg(F.min(id_column).alias("component_id")), "smallest")
    return (grouped.join(smallest, "root")
            .select(id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                         shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest
    id (a NULL id comes last; rows that share the id are told apart by their
    text, and of exact repeats one stays).  Columns are those of ``docs``.
    """
    row = [F.xxhash64(id_column, text).alias("__row"), F.xxhash64(text, id_column).alias("__check")]
    keyed = docs.select("*", *row)
    grouped = _grouped(spark, keyed, [id_column, "__row", "__check"], text, shingle, radius)
    chosen = (grouped.groupBy("root")
              .agg(F.min(F.struct(F.col(id_column).isNull(), F.col(id_column), "__row", "__check")).alias("first"))
              .select("first.__row", "first.__check"))
    return (keyed.dropDuplicates(["__row", "__check"])
            .join(staged(spark, chosen, "chosen"), ["__row", "__check"], "left_semi")
            .select(*docs.columns))
