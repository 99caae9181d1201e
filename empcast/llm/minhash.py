"""Near-duplicate texts by ProbMinHash.

A text is the weighted set of its runs of five words. Every element arrives at random registers at
exponential times, faster the more it weighs, and each register keeps the first to arrive. Arrivals
later than all of a text's registers end early. Two texts agree in a register with the probability
that is their weighted similarity, so texts that agree in a whole band of registers are candidates.
Candidates are verified on their full texts, and links join documents into classes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from empcast.llm.components import connected_components, local_roots
from empcast.llm.frames import checkpointed, slices, texts, unused
from empcast.llm.vectors import in_blocks
from empcast.session import read_table

WORDS = 5
BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
#: Pairs whose registers agree less often than this are not verified: of pairs with a similarity of 0.8,
#: fewer than one in a million do.
LEAST_AGREEMENT = 0.62
#: Partners that a document is verified with first. All others follow unless links already join them.
FIRST_PARTNERS = 2
#: Dropped ids that are sent to all documents at once, about 100 MB in memory.
MAX_SENT_IDS = 2_000_000
#: Texts of one side that a task compares at a time.
BLOCK_TEXTS = 1_000

# Turns ASCII characters that are in no word into spaces.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
#: Distinct words whose hashes a task keeps; the store starts anew beyond it.
MAX_WORDS = 200_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(documents: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, 48-bit element and weight of all distinct word runs, in this order.

    Letter case and punctuation do not count. A text of fewer than five words is one run; one without
    words has none. Takes up to 65,535 documents.
    """
    if len(_hashes) > MAX_WORDS:
        _hashes.clear()
    words = [d.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split() for d in documents]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(counts) - counts
    flat = np.fromiter(map(_hashes.__getitem__, itertools.chain.from_iterable(words)), np.uint64, counts.sum())
    flat = np.concatenate([flat, np.zeros(WORDS, np.uint64)])
    runs = np.where(counts > 0, np.maximum(counts - WORDS + 1, 1), 0)
    doc = np.repeat(np.arange(len(words)), runs)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs) + starts[doc]
    left = counts[doc] - (at - starts[doc])
    value = np.zeros(len(doc), np.uint64)
    for k in range(WORDS):
        value = mixed(value + np.where(k < left, flat[at + k], np.uint64(k)))
    keys = np.sort((doc.astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    weights = np.diff(np.concatenate([first, [len(keys)]]))
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(2 ** 48 - 1), weights


def registers(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, documents: int) -> np.ndarray:
    """The element that arrives first at each register of each document, as 48-bit numbers."""
    time = np.full(documents * REGISTERS, np.inf)
    holder = np.zeros(documents * REGISTERS, np.uint64)
    now, step = np.zeros(len(doc)), 0
    with np.errstate(over="ignore"):
        while len(doc):
            step += 1
            draw = mixed(element + np.uint64(step) * np.uint64(0x9E3779B97F4A7C15))
            now = now - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weight
            at = doc * REGISTERS + (mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(time, at, now)
            first = now == time[at]
            holder[at[first]] = element[first]
            # An element whose last arrival is later than every register can change nothing any more.
            # The latest register only gets earlier, so an older look at it is safe.
            if step < 8 or step % 16 == 0:
                latest = time.reshape(documents, REGISTERS).max(axis=1)
            active = now < latest[doc]
            doc, element, weight, now = doc[active], element[active], weight[active], now[active]
    return holder.reshape(documents, REGISTERS)


def signatures(docs: DataFrame) -> DataFrame:
    """``(id, content, bands, signature)`` of every text with words.

    ``content`` is equal for texts with equal weighted runs, ``bands`` has a number for each band and
    ``signature`` two bytes for each register.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 3_000_000):
            for at in range(0, batch.num_rows, 4096):
                yield _signed(batch.slice(at, 4096))
        _hashes.clear()

    return docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).mapInArrow(
        run, "id long, content long, bands array<long>, signature binary")


def _signed(batch: pa.RecordBatch) -> pa.RecordBatch:
    doc, element, weight = shingles(texts(batch, "text"))
    found, doc = np.unique(doc, return_inverse=True)
    held = registers(doc, element, weight.astype(float), len(found))
    with np.errstate(over="ignore"):
        each = mixed(element + mixed(weight.astype(np.uint64)))
        content = np.zeros(len(found), np.uint64)
        np.add.at(content, doc, each)
        bands = np.zeros((len(found), BANDS), np.uint64)
        for row in range(ROWS):
            bands = mixed(bands + held.reshape(-1, BANDS, ROWS)[:, :, row])
    ends = pa.array(np.arange(0, len(found) * BANDS + 1, BANDS, dtype=np.int32))
    short = (held & np.uint64(0xFFFF)).astype(np.uint16)
    return pa.RecordBatch.from_arrays(
        [batch.column("id").take(pa.array(found)), pa.array(content.view(np.int64)),
         pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64))),
         pa.array([x.tobytes() for x in short], pa.binary())], ["id", "content", "bands", "signature"])


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The probability Jaccard similarity of two weighted sets ``(elements, weights)``.

    For an element with weights ``a_i`` and ``b_i`` it adds ``1 / sum_j max(a_j / a_i, b_j / b_i)``. With
    equal weights this is the plain Jaccard similarity.
    """
    common, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x, y = a[1][i].astype(float), b[1][j].astype(float)
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    # In this order, earlier elements weigh more on b's side of the maximum and later ones on a's.
    later = np.cumsum(x[::-1])[::-1] - x + (a[1].sum() - x.sum())
    earlier = np.cumsum(y) + (b[1].sum() - y.sum())
    return float(np.sum(1 / (later / x + earlier / y)))


@F.arrow_udf(DoubleType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of registers in which two signatures agree."""
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in (a, b))
    return pa.array((x == y).mean(axis=1))


def closest(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """For every ``b`` of ``pairs(a, b)``, the partners whose registers agree with it most often."""
    for side in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("id").alias(side), F.col("signature").alias(f"of_{side}")), side)
    order = Window.partitionBy("b").orderBy(F.desc("agreement"), "a")
    return (pairs.select("a", "b", agreement("of_a", "of_b").alias("agreement"))
            .where(F.col("agreement") >= LEAST_AGREEMENT)
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIRST_PARTNERS).select("a", "b"))


def verified(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs of documents whose whole texts have a similarity of ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a", 2_000_000), "text_b", 2_000_000):
            sides = []
            for side in ("text_a", "text_b"):
                doc, element, weight = shingles(texts(batch, side))
                cut = np.searchsorted(doc, np.arange(batch.num_rows + 1))
                sides.append([(element[s:e], weight[s:e]) for s, e in zip(cut, cut[1:])])
            near = pa.array([similarity(x, y) >= least for x, y in zip(*sides)], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)
        _hashes.clear()
        pa.default_memory_pool().release_unused()

    whole = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    for side in ("a", "b"):
        pairs = pairs.join(whole.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``(doc_id, class_id, kept)`` of every row of ``docs``, from ``doc_id`` and the whole ``text``.

    ``class_id`` is the smallest id that links of similarity ``least`` or more reach, and ``kept`` marks the
    document with that id. Texts without words, null ones too, are classes of their own. Rows that
    repeat an id are one document. No documents give no rows.

    Equal contents are compared once. Each bucket has a pivot drawn at random, so a document meets other
    members of its group in other bands, and is first verified with the pivots closest to it. Buckets
    which that leaves in one piece, as it does with groups of copies, are done; in the others, documents
    of different pieces are compared too: in blocks, or pair by pair where a bucket holds just two.
    """
    signed = checkpointed(signatures(docs))
    content = signed.groupBy("content").agg(F.min("id").alias("first"), F.any_value("bands").alias("bands"),
                                            F.any_value("signature").alias("signature"))
    content = checkpointed(content)
    distinct = content.select(F.col("first").alias("id"), "bands", "signature")
    entries = distinct.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = entries.groupBy("band", "value").agg(
        F.min_by("id", F.xxhash64("id", "band")).alias("pivot"), F.count(F.lit(1)).alias("n"))
    buckets = checkpointed(entries.join(buckets.where("n > 1"), ["band", "value"]))
    pairs = buckets.where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    first = checkpointed(closest(pairs, distinct))
    links = checkpointed(verified(first, docs, least))

    pieces = connected_components(links)
    placed = buckets.join(pieces, "id", "left").withColumn("piece", F.coalesce("component", "id"))
    member = F.struct("id", "piece")
    open_buckets = checkpointed(
        placed.groupBy("band", "value", "n").agg(F.min("piece").alias("least"), F.max("piece").alias("most"),
                                                 F.min(member).alias("a"), F.max(member).alias("b"))
        .where("least < most"))
    rest = checkpointed(placed.drop("n").join(open_buckets.where("n > 2").select("band", "value"), ["band", "value"])
                        .select("band", "value", "id", "piece"))
    whole = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    known = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    twos = checkpointed(open_buckets.where("n = 2").select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), "least", "most")
                        .distinct().join(known, ["a", "b"], "left_anti"))
    late = verified(twos.select("a", "b"), docs, least).join(twos, ["a", "b"]).select(
        F.col("least").alias("a"), F.col("most").alias("b"))
    merged = connected_components(_across_pieces(rest, whole, least).unionByName(late)).toDF("piece", "whole_class")

    found = (signed.select("id", "content").join(content.select("content", "first"), "content")
             .join(pieces.toDF("first", "component"), "first", "left")
             .withColumn("piece", F.coalesce("component", "first")).join(merged, "piece", "left")
             .groupBy("id").agg(F.min(F.coalesce("whole_class", "piece")).alias("class_id")))
    class_id = F.coalesce("class_id", "doc_id")
    return (docs.select(F.col("doc_id").cast("long")).join(found, F.col("doc_id") == found["id"], "left")
            .select("doc_id", class_id.alias("class_id"), F.col("doc_id").eqNullSafe(class_id).alias("kept")))


def _across_pieces(rows: DataFrame, whole: DataFrame, least: float) -> DataFrame:
    """Links between pieces whose documents share a bucket and have a similarity of ``least`` or more.

    Each task compares two blocks of whole texts at once, and passes on a spanning forest of the links.
    """
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a = b = np.zeros(0, np.int64)
        if left.num_rows and right.num_rows:
            sides = [shingles([t or "" for t in x.column("text").to_pylist()]) for x in (left, right)]
            p, q = (np.asarray(x.column("piece")) for x in (left, right))
            x, y = np.nonzero(_similar(*sides, p, q, least))
            names, at = np.unique(np.concatenate([p[x], q[y]]), return_inverse=True)
            a, b = names, names[local_roots(len(names), at[:len(x)], at[len(x):])]
            pa.default_memory_pool().release_unused()
        return pa.table({"a": a, "b": b})

    left, right, keys = in_blocks(rows, rows.toDF(*rows.columns), ["band", "value"], BLOCK_TEXTS)
    left, right = left.join(whole, "id"), right.join(whole.toDF(*whole.columns), "id")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "a long, b long").where("a != b")


Shingles = tuple[np.ndarray, np.ndarray, np.ndarray]


def _similar(left: Shingles, right: Shingles, pieces: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    """Which pairs of documents of different pieces have a similarity of ``least`` or more.

    The sum of ``sqrt(a_i b_i)`` over normed weights is a product of two matrices and never below the
    similarity. For texts without repeated runs it gives the similarity itself; only other pairs above
    ``least`` are worked out one by one. Runs that only one piece holds are in no such pair and left out.
    """
    rows, columns, wanted = len(pieces), len(others), pieces[:, None] != others[None, :]
    holder = np.concatenate([pieces[left[0]], others[right[0]]])
    common, at = np.unique(np.concatenate([left[1], right[1]]), return_inverse=True)
    first = np.zeros(len(common), np.int64)
    first[at] = holder
    common = common[np.bincount(at, holder != first[at], len(common)) > 0]
    near = np.zeros((rows, columns))
    sides = []
    for (doc, element, weight), n in ((left, rows), (right, columns)):
        total, size = np.bincount(doc, weight, n), np.bincount(doc, minlength=n)
        known = np.isin(element, common)
        place = np.searchsorted(common, element[known])
        sides.append((doc[known], place, np.sqrt(weight / total[doc])[known], total, size))
    for start in range(0, len(common), 4096):
        parts = []
        for (doc, place, share, _, _), n in zip(sides, (rows, columns)):
            inside = (place >= start) & (place < start + 4096)
            part = np.zeros((n, min(4096, len(common) - start)), np.float32)
            part[doc[inside], place[inside] - start] = share[inside]
            parts.append(part)
        near += parts[0] @ parts[1].T
    (_, _, _, total_a, size_a), (_, _, _, total_b, size_b) = sides
    plain = (total_a == size_a)[:, None] & (total_b == size_b)[None, :]
    shared = np.rint(near * np.sqrt(np.outer(size_a, size_b)))
    found = wanted & plain & (shared >= least * np.maximum(size_a[:, None] + size_b[None, :] - shared, 1) - 1e-9)
    cuts = [np.searchsorted(doc, np.arange(n + 1)) for (doc, _, _), n in ((left, rows), (right, columns))]
    for i, j in zip(*np.nonzero(wanted & ~plain & (near >= least - 1e-3))):
        a, b = (tuple(x[cut[k]:cut[k + 1]] for x in side[1:]) for side, cut, k in
                ((left, cuts[0], i), (right, cuts[1], j)))
        found[i, j] = similarity(a, b) >= least
    return found


def drop_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates, and all columns.

    A row repeated with its id stays once. Texts are shuffled only if more than ``MAX_SENT_IDS`` ids are dropped.
    """
    dropped = unused(docs, "dropped")
    classes = duplicate_classes(docs, least).where(~F.col("kept")).select(F.col("doc_id").alias(dropped)).distinct()
    kept = _ids_joined(docs, checkpointed(classes), dropped, "left_anti")
    repeated = checkpointed(docs.groupBy(F.col("doc_id").alias(dropped)).count().where(f"count > 1 and {dropped} is not null")
                            .select(dropped))
    if repeated.isEmpty():
        return kept
    once = _ids_joined(kept, repeated, dropped, "left_semi").dropDuplicates(["doc_id"])
    return _ids_joined(kept, repeated, dropped, "left_anti").unionByName(once)


def _ids_joined(docs: DataFrame, ids: DataFrame, name: str, how: str) -> DataFrame:
    """Join documents with a written table of ids, which is sent to the documents where it is small enough."""
    small = ids.count() <= MAX_SENT_IDS
    return docs.join(F.broadcast(ids) if small else ids, docs["doc_id"] == F.col(name), how)


def corpus_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-duplicates among all documents."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))
