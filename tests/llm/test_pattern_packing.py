"""Pattern packing: every token in exactly one place, and few sequences. All texts here are made up."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from empcast.llm import pattern_packing as packing
from empcast.llm.tokens import vocabulary_path


def unpacked(patterns, capacity):
    counts = np.zeros(capacity + 1, np.int64)
    for times, pieces in patterns:
        assert times > 0 and sum(length * each for length, each in pieces) <= capacity
        for length, each in pieces:
            counts[length] += times * each
    return counts


@pytest.mark.parametrize("scale", [1, 1000, 10 ** 9])
def test_plans_hold_every_piece_in_few_sequences(scale):
    rng = np.random.default_rng(5)
    lengths = np.minimum(rng.lognormal(4, 1, 5000).astype(int) + 1, 256)
    histogram = np.bincount(lengths, minlength=257) * scale
    patterns = packing.plan(histogram)
    assert unpacked(patterns, 256).tolist() == histogram.tolist()
    fewest = -(-int(histogram @ np.arange(257)) // 256)
    assert sum(times for times, _ in patterns) <= 1.01 * fewest


def test_repeats_solve_a_histogram_made_of_patterns():
    """Least squares finds repeats for lengths that do fill sequences exactly, without the best-fit step."""
    histogram = np.zeros(65, np.int64)
    for times, lengths in [(40, (10, 20, 34)), (25, (30, 34)), (12, (5, 5, 54)), (7, (64,))]:
        for length in lengths:
            histogram[length] += times
    patterns, repeats = packing.fit_repeats(histogram)
    used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), 65)
    assert (repeats > 0).all()
    assert np.abs(used - histogram)[1:].max() < 0.5


def test_odd_histograms():
    for counts in ({}, {8: 3}, {1: 1}, {5: 4}, {3: 1, 5: 1}, {1: 100, 7: 2}):
        histogram = np.zeros(9, np.int64)
        histogram[list(counts)] = list(counts.values())
        patterns = packing.plan(histogram)
        assert unpacked(patterns, 8).tolist() == histogram.tolist()


def test_documents_read_back(spark):
    rnd = random.Random(1)
    texts = [None, "", "a", "ß é 日本", "word " * 700, *(" ".join(["some", "words"] * rnd.randint(1, 40)) for _ in range(80))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, length long").repartition(5)
    found = packing.pack_by_patterns(docs, vocabulary_path(), capacity=64).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    total = 0
    for doc, own in itertools.groupby(sorted(found, key=lambda r: (r.doc_id, r.piece)), key=lambda r: r.doc_id):
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        own = list(own)
        assert [(r.piece, r.start, r.length) for r in own] == [
            (i, s, min(64, len(ids) - s)) for i, s in enumerate(range(0, len(ids), 64))]
        for r in own:
            assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[r.start:r.start + r.length]))
        total += len(ids)
    assert {r.doc_id for r in found} == set(range(len(texts)))
    sequences = 0
    for _, own in itertools.groupby(sorted(found, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        sequences, at = sequences + 1, 0
        for r in own:
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert sequences <= -(-total // 64) + 1


def test_repeated_rows_null_ids_and_no_documents(spark):
    schema = "doc_id long, text string"
    twice = packing.pack_by_patterns(spark.createDataFrame([(None, "a b"), (None, "a b")], schema), vocabulary_path(), 16)
    assert sorted((r.doc_id, r.sequence_id, r.offset) for r in twice.collect()) == [(None, 0, 0), (None, 0, 3)]
    assert packing.pack_by_patterns(spark.createDataFrame([], schema), vocabulary_path()).count() == 0
