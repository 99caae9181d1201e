"""Phrases whose words stand together more often than chance, for each language.

Counting uses stripes. A stripe belongs to a prefix and counts every word that follows it; the stripe of
the empty prefix counts single words. Tasks build stripes from their own texts, and the stripes of one
prefix are merged element by element after the shuffle. One structure then answers everything: its
entries are the phrases one word longer, its total is the prefix's own count, and its largest entry
tells whether a longer phrase explains the prefix.

Prefixes grow by one word a pass. A phrase can only be frequent if the same words without the first and
without the last are, so each pass follows just those. Their hashes travel in a bitmap of fixed size;
a collision costs a little counting and never changes a result. Most pairs of frequent words are rare all the
same. So pairs are first counted by hash alone, at about a byte each, and only those whose hash is frequent get
stripes. Tasks pass their stripes on in a fixed number of blocks, dealt by prefix. Those of very common prefixes are
dealt by their next word too, so neither a task nor a merge holds a whole vocabulary.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from empcast.llm.frames import checkpointed, slices
from empcast.session import read_table

UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANG = "und"

#: Size of the bitmap of frequent phrases, as a power of two of bits: 2 ** 26 bits are 8 MB.
FILTER_POWER = 26
#: The same for pairs of words before their stripes are built, and how many parts of it are counted apart.
PAIR_POWER, PAIR_PARTS = 27, 256
#: Pairs that a task holds before it passes their hashes on.
HELD_PAIRS = 4_000_000
#: Bytes from which on a word is hashed by itself.
LONG_WORD = 64
#: Distinct words and phrases that one task counts before it passes its stripes on.
MAX_HELD = 1_000_000
#: Blocks that the stripes of a language are dealt into. Stripes of prefixes that occur at least ``COMMON`` times, and the
#: one of single words, are spread over all of them; others cannot have more than ``COMMON`` entries.
BLOCKS, COMMON = 1024, 1_000_000

#: One block of a task's stripes: each has its prefix and the number of its entries in ``next`` and ``counts``.
STRIPES = "lang string, block int, prefixes array<string>, sizes array<int>, next array<string>, counts array<long>"
MERGED = "lang string, prefix string, total long, next array<string>, counts array<long>, slots array<long>"

_FOLD = bytes.maketrans(UPPER + BREAKS, LOWER + b" " * len(BREAKS))
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)], _KIND[list(BREAKS)] = 1, 2
_STRIPE_COLUMNS = [c.split()[0] for c in STRIPES.split(", ")]
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _slots(hashes: np.ndarray, power: int) -> np.ndarray:
    """Where phrase hashes stand in a bitmap of ``2 ** power`` bits."""
    return ((hashes ^ (hashes >> np.uint64(29))) * _SPREAD) >> np.uint64(64 - power)


def _hashes(words: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time for all words together."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    starts, sizes = offsets[:-1], np.diff(offsets)
    letters = np.frombuffer(b"".join([words.buffers()[2] or b"", bytes(8)]), np.uint8)
    eight = np.ndarray(len(letters) - 7, "<u8", letters, strides=(1,))
    found, left = sizes.astype(np.uint64) * _SPREAD, np.flatnonzero(sizes)
    for done in range(0, LONG_WORD, 8):
        if not len(left):
            break
        part = eight[starts[left] + done] & _FIRST_BYTES[np.minimum(sizes[left] - done, 8)]
        mixed = (found[left] ^ part) * _STEP
        found[left] = mixed ^ (mixed >> np.uint64(32))
        left = left[sizes[left] > done + 8]
    for i in left.tolist():
        found[i] = xxhash.xxh3_64_intdigest(words[i].as_py())
    return found


@functools.lru_cache(maxsize=100_000)
def _hash(word: bytes) -> np.ndarray:
    return _hashes(pa.array([word], pa.binary()))


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.ListArray:
    """``values`` between one of ``bounds`` and the next, as one list each."""
    inner = values.slice(bounds[0], bounds[-1] - bounds[0])
    return pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), inner)


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each phrase hash has its bit in ``bitmap``."""
    slots = _slots(hashes, len(bitmap).bit_length() + 2)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Counter:
    """Counts of phrases of ``length`` words and the word after them, over the texts of one task.

    ``known`` and ``common`` are bitmaps of the phrases of that length that are frequent and very common, ``longer``
    one of the phrases with the next word that may be frequent; without it all may be.
    """

    def __init__(self, length: int, known: np.ndarray, common: np.ndarray, longer: np.ndarray | None = None):
        self.length, self.known, self.common, self.longer = length, known, common, longer
        self.columns = ["lang", *(f"w{i}" for i in range(length)), "next"]
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.hashes = np.zeros(0, np.uint64)
        self.parts: list[pa.Table] = []
        self.held = self.merged = 0

    def _number(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words) - self.index.keys())
        if new:
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.hashes = np.concatenate([self.hashes, _hashes(pa.array(new, pa.binary()))])
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def _following(self, texts: list[bytes], langs: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray, np.ndarray]:
        """Words and languages by place, the places of phrases that go on with a word, and the hashes of both together.

        Only phrases that are frequent, as they stand and one word later, are followed.
        """
        data = b"\n".join(texts)
        kind = _KIND[np.frombuffer(data, np.uint8)]
        inside = kind == 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        letters = np.frombuffer(data.translate(_FOLD), np.uint8)[inside]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        lang = np.repeat(self._number(langs), np.diff(np.searchsorted(starts, ends), prepend=0))
        k, n = self.length, len(words)
        if not k or n <= k:
            return words, lang, np.arange(n if not k else 0), np.zeros(0, np.uint64)
        piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
        hashes, own = self.hashes[lang], _hashes(words)
        for i in range(k):
            hashes = hashes[:n - k + 1] * _STEP + own[i:n - k + 1 + i]
        frequent = _holds(self.known, hashes)
        at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[:n - k] == piece[k:]))
        return words, lang, at, hashes[at] * _STEP + own[at + k]

    def add(self, texts: list[bytes], langs: list[bytes]) -> None:
        """Count the phrases of ``texts``."""
        words, lang, at, longer = self._following(texts, langs)
        if self.longer is not None:
            at = at[_holds(self.longer, longer)]
        if len(at):
            places = range(self.length + 1)
            used = np.zeros(len(words), bool)
            for i in places:
                used[at + i] = True
            # Arrow tells equal words apart, so only different ones become Python objects.
            named = words.filter(pa.array(used)).dictionary_encode()
            numbers = np.zeros(len(words), np.int64)
            numbers[used] = self._number(named.dictionary.to_pylist())[named.indices.to_numpy()]
            self._keep(pa.table([lang[at], *(numbers[at + i] for i in places), np.ones(len(at), np.int64)],
                                names=[*self.columns, "count"]))

    def pair_slots(self, texts: list[bytes], langs: list[bytes]) -> np.ndarray:
        """Where the pairs of frequent words in ``texts`` stand in their bitmap, once for each occurrence."""
        return _slots(self._following(texts, langs)[-1], PAIR_POWER).astype(np.int64)

    def _keep(self, found: pa.Table) -> None:
        self.parts.append(self._sum(found))
        self.held += self.parts[-1].num_rows
        if self.held > max(MAX_HELD, 2 * self.merged):
            self.parts = [self._sum(pa.concat_tables(self.parts))]
            self.held = self.merged = self.parts[0].num_rows

    def _sum(self, rows: pa.Table) -> pa.Table:
        summed = rows.group_by(self.columns, use_threads=False).aggregate([("count", "sum")])
        return summed.select([*self.columns, "count_sum"]).rename_columns([*self.columns, "count"])

    @property
    def full(self) -> bool:
        return self.merged > MAX_HELD or len(self.index) > MAX_HELD

    def _blocks(self, prefix: list[np.ndarray], following: np.ndarray) -> np.ndarray:
        hashes = functools.reduce(lambda a, b: a * _STEP + b, (self.hashes[w] for w in prefix))
        spread = _holds(self.common, hashes) if self.length else True
        return (_slots(hashes, 32) + np.where(spread, self.hashes[following] % np.uint64(BLOCKS), np.uint64(0))) % np.uint64(BLOCKS)

    def stripes(self) -> Iterator[pa.RecordBatch]:
        """One row for each language and block, with its stripes; starts anew."""
        if self.parts:
            rows = self._sum(pa.concat_tables(self.parts))
            *prefix, following, counts = (c.to_numpy() for c in rows.columns)
            keys = np.stack([prefix[0], self._blocks(prefix, following).astype(np.int64), *prefix[1:]])
            order = np.lexsort(keys[::-1])
            keys = keys[:, order]
            new = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
            first, block = np.flatnonzero(new.any(axis=0)), np.flatnonzero(new[:2].any(axis=0))
            names, words = pa.array(self.index, pa.binary()).cast(pa.string()), list(self.index)
            nexts, counts = names.take(pa.array(following[order])), pa.array(counts[order])
            phrases = pa.array([b" ".join([words[w] for w in key]).decode() for key in keys[2:, first].T.tolist()], pa.string())
            sizes = pa.array(np.diff(first, append=len(order)), pa.int32())
            ends = np.append(block, len(order))
            for a in range(0, len(block), BLOCKS // 4):
                inner = ends[a:a + BLOCKS // 4 + 1]
                own = np.searchsorted(first, inner)
                yield pa.RecordBatch.from_arrays([
                    names.take(pa.array(keys[0, inner[:-1]])), pa.array(keys[1, inner[:-1]], pa.int32()), _lists(own, phrases),
                    _lists(own, sizes), _lists(inner, nexts), _lists(inner, counts)], _STRIPE_COLUMNS)
        self.clear()


def _gaps(slots: np.ndarray) -> np.ndarray:
    """Sorted numbers as bytes: the distance from one to the next, where 255 means that more follows."""
    far, near = np.divmod(np.diff(slots, prepend=0), 255)
    ends = np.cumsum(far + 1)
    coded = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
    coded[ends - 1] = near
    return coded


def _from_gaps(coded: bytes) -> np.ndarray:
    steps = np.frombuffer(coded, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _pairs(known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The hashes of all pairs of frequent words that a task reads, by part of their bitmap."""
    size = 2 ** PAIR_POWER // PAIR_PARTS

    def coded(found: list[np.ndarray]) -> pa.RecordBatch:
        slots = np.sort(np.concatenate(found))
        bounds = np.searchsorted(slots, np.arange(PAIR_PARTS + 1) * size)
        parts = np.flatnonzero(np.diff(bounds))
        gaps = [_gaps(slots[bounds[p]:bounds[p + 1]] - p * size).tobytes() for p in parts]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(gaps, pa.binary())], ["part", "gaps"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, np.uint8)
        counter, found = _Counter(1, bits, bits), []
        for batch in slices(batches, "text"):
            found.append(counter.pair_slots(batch.column("text").cast(pa.binary()).to_pylist(),
                                            batch.column("lang").cast(pa.binary()).to_pylist()))
            if sum(map(len, found)) > HELD_PAIRS:
                yield coded(found)
                found = []
            if counter.full:
                counter.clear()
        if found:
            yield coded(found)
    return run


def _frequent_slots(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Which places of each part of the pairs' bitmap occur at least ``min_count`` times; rows come sorted by part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 2 ** PAIR_POWER // PAIR_PARTS
        rows = ((part, gaps.as_py()) for batch in batches for part, gaps in zip(batch.column("part").to_pylist(), batch.column("gaps")))
        for part, own in itertools.groupby(rows, lambda row: row[0]):
            counts = np.zeros(size, np.int64)
            for _, gaps in own:
                counts += np.bincount(_from_gaps(gaps), minlength=size)
            bits = np.packbits(counts >= min_count, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], ["part", "bits"])
    return run


def _frequent_pairs(rows: DataFrame, known, min_count: int):
    """A broadcast bitmap that holds every pair of words with at least ``min_count`` occurrences, and few others."""
    coded = rows.mapInArrow(_pairs(known), "part int, gaps binary").repartition("part").sortWithinPartitions("part")
    size = 2 ** PAIR_POWER // PAIR_PARTS // 8
    bits = bytearray(size * PAIR_PARTS)
    for row in coded.mapInArrow(_frequent_slots(min_count), "part int, bits binary").collect():
        bits[row.part * size:(row.part + 1) * size] = row.bits
    return rows.sparkSession.sparkContext.broadcast(bytes(bits))


def _count(length: int, bitmaps: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stripes of all prefixes of ``length`` words, summed over the texts that a task reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(length, *(np.frombuffer(bits.value, np.uint8) for bits in bitmaps))
        for batch in slices(batches, "text"):
            counter.add(batch.column("text").cast(pa.binary()).to_pylist(),
                        batch.column("lang").cast(pa.binary()).to_pylist())
            if counter.full:
                yield from counter.stripes()
        yield from counter.stripes()
    return run


def _phrase_slots(langs: list[str], prefixes: list[str], nexts: pa.ListArray) -> np.ndarray:
    """Where each prefix with each of its next words stands in the bitmap of frequent phrases."""
    starts = np.zeros(len(langs), np.uint64)
    for i in np.flatnonzero(nexts.value_lengths().to_numpy()).tolist():
        words = [langs[i], *prefixes[i].split(" ")] if prefixes[i] else [langs[i]]
        starts[i:i + 1] = functools.reduce(lambda a, b: a * _STEP + b, (_hash(w.encode()) for w in words))
    last = _hashes(nexts.flatten().cast(pa.binary()))
    return _slots(np.repeat(starts, nexts.value_lengths().to_numpy()) * _STEP + last, FILTER_POWER).astype(np.int64)


def _merge(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge the stripes of equal prefixes element by element; rows come sorted by language and block.

    ``total`` sums all entries; only next words that follow at least ``min_count`` times are listed.
    """
    def merged(rows: pa.Table, close_last: bool) -> tuple[pa.RecordBatch | None, pa.Table]:
        lang, block, *lists = (rows.column(c).combine_chunks() for c in _STRIPE_COLUMNS)
        prefixes, sizes, nexts, counts = (part.flatten() for part in lists)
        keys = np.stack([lang.dictionary_encode().indices.to_numpy(), block.to_numpy()])
        group = np.cumsum(np.concatenate([[False], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
        named = prefixes.dictionary_encode()
        stripe = np.repeat(group, lists[0].value_lengths().to_numpy()) * len(named.dictionary) + named.indices.to_numpy()
        flat = pa.table([np.repeat(stripe, sizes.to_numpy()), nexts, counts], names=["stripe", "next", "count"])
        sums = flat.group_by(["stripe", "next"], use_threads=False).aggregate([("count", "sum")]).sort_by("stripe")
        of, counts = sums.column("stripe").to_numpy(), sums.column("count_sum").to_numpy()
        following = sums.column("next").combine_chunks()
        first = np.flatnonzero(np.diff(of, prepend=-1))
        bounds, (group_of, prefix_of) = np.append(first, len(of)), np.divmod(of[first], len(named.dictionary))
        done = len(first) if close_last else np.searchsorted(group_of, group[-1])
        # The last block may go on in the next batch: it is carried there in its merged form.
        rest = rows.slice(0, 0)
        if not close_last:
            own, entries = np.array([done, len(first)]), np.array([bounds[done], len(of)])
            rest = pa.table([lang[-1:], block[-1:], _lists(own, named.dictionary.take(pa.array(prefix_of))),
                             _lists(own, pa.array(np.diff(bounds), pa.int32())), _lists(entries, following),
                             _lists(entries, pa.array(counts))], schema=rows.schema)
        if not done:
            return None, rest
        end = bounds[done]
        totals = np.add.reduceat(counts[:end], first[:done])
        kept = np.flatnonzero(counts[:end] >= min_count)
        offsets = pa.array(np.searchsorted(kept, bounds[:done + 1]), pa.int32())
        nexts = pa.ListArray.from_arrays(offsets, following.take(pa.array(kept)))
        langs = lang.take(pa.array(np.searchsorted(group, group_of[:done])))
        phrases = named.dictionary.take(pa.array(prefix_of[:done]))
        slots = pa.array(_phrase_slots(langs.to_pylist(), phrases.to_pylist(), nexts))
        return pa.RecordBatch.from_arrays(
            [langs, phrases, pa.array(totals), nexts, pa.ListArray.from_arrays(offsets, pa.array(counts[kept])),
             pa.ListArray.from_arrays(offsets, slots)], [c.split()[0] for c in MERGED.split(", ")]), rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                out, rest = merged(pa.concat_tables([rest.cast(rows.schema), rows]) if rest else rows, False)
                if out:
                    yield out
        if rest:
            yield merged(rest, True)[0]
    return run


def _bitmap(spark: SparkSession, stripes: DataFrame, least: int):
    """The phrases of a pass that occur at least ``least`` times, as a broadcast bitmap of fixed size."""
    parts = (stripes.select(F.explode(F.arrays_zip("slots", "counts")).alias("phrase"))
             .where(F.col("phrase.counts") >= least).select(F.col("phrase.slots").alias("slot"))
             .groupBy(F.shiftright("slot", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(32767)).alias("bits")))
    bits = bytearray(2 ** FILTER_POWER // 8)
    for row in parts.toLocalIterator():
        bits[row.part * 4096:(row.part + 1) * 4096] = row.bits
    return spark.sparkContext.broadcast(bytes(bits))


def count_stripes(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> DataFrame:
    """Merged stripes of all prefixes below ``max_words`` words that can start a frequent phrase.

    Columns: ``lang``, ``prefix`` (words joined by a space, empty for single words), ``total``, ``next`` and
    ``counts``, the words that follow at least ``min_count`` times. A prefix may have several rows, one for each
    block, whose totals add up. The total of the empty prefix is the number of words; others count only
    occurrences that may belong to a longer frequent phrase.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keys, passes = ["lang", "block"], []
    bitmaps = [spark.sparkContext.broadcast(b"")] * 2
    for length in range(max_words):
        stripes = rows.mapInArrow(_count(length, bitmaps), STRIPES)
        stripes = stripes.repartition(*keys).sortWithinPartitions(*keys)
        passes.append(checkpointed(stripes.mapInArrow(_merge(min_count), MERGED)))
        if length < max_words - 1:
            bitmaps = [_bitmap(spark, passes[-1], least) for least in (min_count, max(min_count, COMMON))]
            if not length:
                bitmaps.append(_frequent_pairs(rows, bitmaps[0], min_count))
    return functools.reduce(DataFrame.union, passes).drop("slots")


def chance_score() -> Column:
    """``floor(1000 * a * n / (l * r))``; decimals keep the products exact, which pass 64 bits in a large corpus."""
    return F.expr("1000 * cast(a as decimal(18, 0)) * cast(n as decimal(16, 0)) "
                  "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")


def collocations(docs: DataFrame, top: int = 2000, max_words: int = 5, min_count: int = 100,
                 subsumed_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than chance their parts meet.

    Reads ``lang`` and ``text`` of ``docs``. A-Z are lower-cased, texts end at ``.,;:!?`` and line breaks,
    and words at spaces and tabs. Phrases have 2 to ``max_words`` words and at least ``min_count``
    occurrences ``a``. A phrase is cut where ``score = floor(1000 * a * n / (l * r))`` is lowest, the first
    such place; ``l`` and ``r`` count its parts, ``n`` all words of the language. A phrase inside a longer
    one with at least ``subsumed_percent`` of its occurrences is left out.

    Columns: ``lang, rank, phrase, a, l, r, n, score``, ranked by score, ``a`` and phrase. A null language is
    'und', a null text is empty, repeated rows count each time, and no documents give no rows. Other
    columns are not read.
    """
    stripes = count_stripes(docs, max_words, min_count)
    right = (stripes.where("prefix != ''").groupBy("lang", F.col("prefix").alias("phrase"))
             .agg(F.max(F.array_max("counts")).alias("right")))
    # Every part of a frequent phrase is as frequent, so it has an entry of its own.
    counted = (stripes.select("lang", F.nullif("prefix", F.lit("")).alias("prefix"), F.explode(F.arrays_zip("next", "counts")).alias("entry"))
               .select("lang", "prefix", F.concat_ws(" ", "prefix", "entry.next").alias("phrase"), F.col("entry.counts").alias("a")))
    phrases = counted.where("prefix IS NOT NULL").drop("prefix")
    # Stripes know the longer phrases that go on to the right; those to the left share all but a first word.
    left = (phrases.where(F.size(F.split("phrase", " ")) > 2)
            .groupBy("lang", F.regexp_replace("phrase", "^[^ ]+ ", "").alias("phrase")).agg(F.max("a").alias("left")))
    longer = F.greatest(F.coalesce("right", F.lit(0)), F.coalesce("left", F.lit(0)))
    kept = (phrases.join(right, ["lang", "phrase"], "left")
            .join(left, ["lang", "phrase"], "left")
            .where((longer == 0) | (longer * 100 < F.col("a") * subsumed_percent)))
    words = F.split("phrase", " ")
    cuts = (kept.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("start"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("end")))

    def counts_of(part: str, name: str) -> DataFrame:
        return counted.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))

    sizes = stripes.where("prefix = ''").groupBy("lang").agg(F.sum("total").alias("n"))
    best = (cuts.join(counts_of("start", "l"), ["lang", "start"]).join(counts_of("end", "r"), ["lang", "end"])
            .join(sizes, "lang").groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct(chance_score().alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the corpus."""
    return collocations(read_table(spark, tables_dir, "documents"))
