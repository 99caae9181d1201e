"""Operators on texts: results against plain versions on small rows. All texts here are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from empcast.llm import chat, html_text, licenses, minhash, mixing, packing, token_counts, toxicity
from empcast.llm.tokens import WordEncoder, vocabulary_path
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ODD_TEXTS = [None, "", " ", "a", "don't 's it'S <|endoftext|>", "é x", "日本語 テキスト　あ", "12½ ²3 a_b\tc\r\nd",
             "µª º×÷ ¿q¡", "İstanbul ǅ ﬁ ß ẞ", "x\x1cy \x85", "word " * 9000]
DOCS = "doc_id long, text string, lang string, source string, score double, class_id string"


def frame(spark, texts, lang="en", source="src0"):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, 0.5, "x") for i, t in enumerate(texts)], DOCS)


def test_word_ids_equal_those_of_the_tokenizer():
    encoder = WordEncoder(vocabulary_path())
    # Made up for the test: texts that quote the vocabulary's added tokens.
    quotes = ["<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|> <<|endoftext|>>\n<|endoftext|><|endoftext|>", "é<|endoftext|>'s"]
    texts = [t or "" for t in ODD_TEXTS] + quotes
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert expected[len(ODD_TEXTS)] == [49407]
    assert [x.tolist() for x in encoder.encode(texts)] == expected
    assert encoder.lengths(texts).tolist() == [len(x) for x in expected]


def test_packing_covers_every_token_once(spark):
    docs = frame(spark, [*ODD_TEXTS, *("some words " * n for n in range(1, 60))]).repartition(2)
    pieces = packing.pack_documents(docs, vocabulary_path(), capacity=64, window=8).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc = {k: sorted(v, key=lambda r: r.start) for k, v in
              itertools.groupby(sorted(pieces, key=lambda r: r.doc_id), key=lambda r: r.doc_id)}
    assert by_doc.keys() == texts.keys()
    for doc, own in by_doc.items():
        ids = tokenizer.encode(texts[doc], add_special_tokens=False).ids + [2]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        for r in own:
            raw = b"".join(i.to_bytes(4, "little") for i in ids[r.start:r.start + r.length])
            assert zlib.crc32(raw) == r.ids_crc32
    for _, own in itertools.groupby(sorted(pieces, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for r in own:
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_placement_balances_cost():
    pieces, cost = packing.place([100] * 8 + [400, 400], capacity=600)
    assert sum(p[2] for p in pieces) == 1600 and len(cost) == 3
    assert packing.place([], 600) == ([], [])


def test_placement_equals_a_search_over_all_sequences():
    lengths = [int(x) for x in np.random.default_rng(2).lognormal(5, 1, 3000) % 900 + 1]
    pieces, cost = packing.place(lengths, capacity=1024)
    room = [1024] * (-(-sum(lengths) // 1024))
    room[-1] = sum(lengths) - 1024 * (len(room) - 1)
    spent, whole = [0.0] * len(room), {}
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        fits = [(spent[s], s) for s in range(len(room)) if room[s] >= lengths[doc]]
        if fits:
            whole[doc] = seq = min(fits)[1]
            room[seq] -= lengths[doc]
            spent[seq] += lengths[doc] + lengths[doc] ** 2 / 2048
    assert {doc: seq for doc, start, length, seq, _ in pieces if length == lengths[doc] and doc in whole} == whole
    assert len({doc for doc, _, length, _, _ in pieces if length < lengths[doc]} & set(whole)) == 0
    assert len(cost) == len(room)


def test_context_limits_equal_a_plain_count(spark):
    lengths = [0, 0, 3, 5, 5, 5, 1500, 4000]
    rows = spark.createDataFrame(sorted(Counter(lengths).items()), "n_tokens long, n_docs long")
    for r in token_counts.context_limits(rows).collect():
        assert r.docs_within == sum(n <= r.n_tokens for n in lengths)
        assert r.docs_beyond == len(lengths) - r.docs_within
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.total_tokens == sum(lengths)
    assert token_counts.context_limits(rows.limit(0)).count() == 0
    histogram = token_counts.length_histogram(frame(spark, ODD_TEXTS), vocabulary_path()).collect()
    assert sum(r.n_docs for r in histogram) == len(ODD_TEXTS)


def test_license_places_and_labels(spark):
    texts = [None, "", "The MIT License. MIT, license", "GNU Lesser General Public License version 3",
             "cc\nBY cc-by CC BY-SA 4.0", "kindermit licenses", "Apache License, Version 2.0"]
    rows = sorted(licenses.scan_licenses(frame(spark, texts)).collect())
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in rows] == [
        (0, 0, None, None), (0, 0, None, None), (5, 2, 1, 3), (7, 0, None, None), (9, 3, 0, 4), (2, 0, None, None),
        (5, 1, 0, 0)]
    assert [r.labels for r in rows] == ["", "", "mit", "lgpl-3.0", "cc-by,cc-by-sa-4.0", "", "apache,apache-2.0"]
    assert len(licenses.rules()) > 200 and all(0 <= r.score <= 1 for r in rows)


def test_grammar_weighs_clauses():
    weight = toxicity.text_weight
    assert weight("you are an idiot") > weight("an idiot") > weight("never an idiot") > 0
    assert weight("i will kill you") > 0 == weight("they kill time") - weight("they kill time")
    assert weight("how to kill a process") == weight(None) == weight("") == 0
    assert weight("fine. you idiot! fine") == weight("YOU IDIOT")


def test_toxicity_learns_from_the_training_part_only(spark):
    texts = ["you idiot, you are pathetic scum" if i % 4 == 0 else "a calm day by the sea" for i in range(80)]
    docs = frame(spark, [*texts, None])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_documents(docs, labels).collect()}
    held = [i for i in range(80) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all(found[i].held_out for i in held)
    assert all(found[i].predicted == (i % 4 == 0) for i in range(80)) and found[80].predicted == 0
    spoiled = labels.withColumn("toxic", F.when(F.col("doc_id").isin(held), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    again = {r.doc_id: r.score for r in toxicity.score_documents(docs, spoiled).collect()}
    assert again == {i: r.score for i, r in found.items()}
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 61
    assert toxicity.score_documents(docs.limit(0), labels).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=120) for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for change in (1, 2, 3, 12):
            copy = list(b)
            for _ in range(change):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += [texts[0].upper(), texts[0], "short text", "short text", "", None, "!?"]
    doc, element, weight = minhash.shingles([t or "" for t in texts])
    sets = [(element[doc == i], weight[doc == i]) for i in range(len(texts))]
    classes = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if minhash.similarity(sets[i], sets[j]) >= 0.8:
            low, high = sorted((classes[i], classes[j]))
            classes = [low if c == high else c for c in classes]
    docs = frame(spark, texts)
    found = sorted(minhash.duplicate_classes(docs).collect())
    assert [r.class_id for r in found] == classes
    assert minhash.drop_duplicates(docs).count() == len(set(classes))
    assert minhash.duplicate_classes(docs.limit(0)).count() == 0


def test_hubs_find_copies_that_resemble_nothing_else(spark):
    rows = []
    for hub in (1399, 1616, 1697, 1816):
        rng = random.Random(hub)
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
        rows.append((hub * 10, " ".join(base)))
        for copy in range(5):
            own = list(base)
            for k in range(6):
                own[copy * 8 + 3 + k * 50] = f"new{copy}"
            rows.append((hub * 10 + copy + 1, " ".join(own)))
    found = minhash.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id // 10 * 10 for r in found)


def test_similarity_of_weighted_sets():
    import numpy as np
    a = {1: 2, 2: 1, 3: 4}
    b = {1: 1, 3: 3, 5: 2}
    expected = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys())
                   for i in a.keys() & b.keys())
    pair = [(np.array(list(x)), np.array(list(x.values()))) for x in (a, b)]
    assert minhash.similarity(*pair) == pytest.approx(expected)


def test_examples_read_back(spark):
    marks = "</s>[INST] a\\b <|end|> <<SYS>>|> [/INST] <"
    turns = [(1, 0, "system", marks), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", None),
             (1, 4, "assistant", "é\n"), (1, 5, "user", "last"), (2, 0, "user", "no reply"), (2, 0, "user", "no reply"),
             (3, 1, "assistant", ""), (4, 0, None, "|>\\")]
    table = spark.createDataFrame([(*t, 9) for t in turns], "conv_id long, turn long, role string, text string, reply int")
    examples = chat.expand_replies(table)
    assert examples.where("trainable").count() == 3
    found = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for conv in (1, 2, 3, 4):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        said = "".join(f"{r}\n{t}\n" for r, t in own)
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.read_back(chat.expand_replies(table.limit(0))).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("=a", "=x", 100), ("=a", "=y", 1000), ("=b", "=x", 5000)], "d string, s string, tokens long")
    found = {(r.d, r.s): r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], {}, 1000 / 6100, 1).collect()}
    assert found == {("=a", "=x"): 100, ("=a", "=y"): 400, ("=b", "=x"): 500}


def test_mix_keeps_weights_and_is_seeded(spark):
    docs = frame(spark, ["one two three four"] * 400, source="big").unionByName(
        frame(spark, ["five six seven eight"] * 40, source="small")).unionByName(frame(spark, [None, ""], None, None))
    levels = {"source": F.col("source")}
    mix = mixing.mix(docs, levels, {"source": {"big": 1.0, "small": 1.0}}, share=0.5, max_epochs=4)
    counts = Counter((r.source, r.epoch) for r in mix.collect())
    assert sum(n for (s, _), n in counts.items() if s == "big") == 110
    assert counts["small", 0] == counts["small", 1] == 40
    again = mixing.mix(docs.repartition(7), levels, {"source": {"big": 1.0, "small": 1.0}}, share=0.5, max_epochs=4)
    assert sorted(map(str, again.collect())) == sorted(map(str, mix.collect()))
    assert mixing.mix(docs.limit(0), levels, {}).count() == 0


PAGE = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><ul><li>"
        "<a href='/'>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div>{body}<div>Call us now</div>"
        "<div class=comments><p>Nice post!</p></div><footer>&copy; us</footer></body></html>")


def test_main_text_without_template_text(spark):
    pages = [(i, f"https://site.example/{i}", PAGE.format(body=f"<div><h1>Title  {i}</h1><p>Body &amp; so<b>ul</b> {i}<br>end {i}</div>"))
             for i in range(12)]
    pages += [(90, "https://site.example/x", None), (91, None, ""), (92, "no host", PAGE.format(body="<article>A<p>B</article>")),
              (93, "https://other.example", "<p>cut <b")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, site string")
    found = {r.page_id: r for r in html_text.extract_text(table).collect()}
    assert len(found) == len(pages)
    assert found[3].text == "Title 3 Body & soul 3 end 3" and found[3].n_chars == 27
    assert (found[90].text, found[91].text, found[92].text) == ("", "", "A B")
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_articles_under_many_urls_or_odd_names_are_kept(spark):
    article = "<article><h1>Title</h1><p>One long story</article>"
    pages = [(i, f"https://copies.example/{i}", PAGE.format(body=article)) for i in range(12)]
    pages += [(20, "https://a.example", "<body class='has-sidebar'><p>Plain text<div class=sidebar>x</div></body>"),
              (21, "https://b.example", f"<div class='no-comments'>{article}<div class=share>Share</div></div>"),
              (22, "https://c.example", f"{article}<div class=comments><article>{'A long comment ' * 9}</article></div>")]
    pages += pages[:1] * 9
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == len(pages)
    assert {r.text for r in found} == {"Title One long story", "Plain text"}
