"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Small transducers read the words of a clause in turn. One marks insults, one threats, one finds the
person addressed, one carries a negation forward and one a reporting verb. Their composition walks
the clause once and weighs each insult or threat by what stands around it: "you are an idiot" weighs
more than "an idiot", which weighs more than "not an idiot" or "they called me an idiot". A text's
weight is the sum over its matched clauses; a logistic curve fitted on labelled texts turns the
weight into a probability.

The listed insults are only a start. Words that stand in many more toxic than clean labelled texts become
further arcs of the insult transducer, each with a weight of its own, so the grammar follows the language and
the slang of the corpus.
"""

from __future__ import annotations

import functools
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from empcast.llm.frames import checkpointed, unused
from empcast.session import read_table

# Insults in English, German, French and Spanish.
INSULTS = """idiot idiots moron morons loser losers clown clowns scum trash worthless pathetic disgusting stupid
imbecile dumbass asshole bastard bitch creep filth garbage vermin trottel vollidiot arschloch abschaum dummkopf
wertlos widerlich connard connasse abruti imbécile salaud ordure minable idiota imbécil estúpido estúpida escoria
basura gilipollas despreciable""".split()
# Verbs that threaten when their object is a person.
THREATS = """kill hurt destroy beat stab shoot strangle burn töten umbringen verprügeln tuer frapper étrangler matar
golpear apuñalar""".split()
# Persons that an insult or a threat is aimed at.
TARGETS = """you your youre u they them he him she her people du dich ihr euch sie tu te toi vous eux ellos ellas
ustedes usted""".split()
NEGATIONS = "not never no isnt arent wasnt dont nicht kein keine nie pas jamais nunca jamás".split()
# Verbs and nouns that report what someone else said.
REPORTS = "said says called calls quoted wrote claimed alleged sagte nannte dit appelé dijo llamó".split()

CLASSES = {w: kind for kind, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS),
                                       ("threat", THREATS), ("insult", INSULTS)) for w in words}
#: How many words a negation, a report or a target reaches forward.
REACH = {"negation": 3, "report": 6, "target": 4}
#: Factors on the weight of an insult or threat that stands within such a reach.
FACTORS = {"negation": 0.4, "report": 0.6, "target": 1.5}
#: An insult stands by itself; a threat only counts with a target before or after it.
WEIGHTS = {"insult": 1.0, "threat": 0.5}

#: Labelled texts that cues are learned from, at most; toxic texts that a cue stands in, at least; and cues kept.
LEARNED_TEXTS, CUE_TEXTS, MAX_CUES = 50_000, 5, 5_000
#: Smallest log odds ratio of a cue; a word with that much evidence weighs as much as a listed insult.
CUE_EVIDENCE = 3.0

_CLAUSE_END = re.compile(r"[.;:?\n]")
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_PART = re.compile(r"[^\W_]+")
_CORES = frozenset([*INSULTS, *THREATS])

State = tuple[int, ...]


class Transducer:
    """Reads one word class at a time; gives the next state and a factor for the weight."""

    def __init__(self, start: State, step):
        self.start, self.step = start, functools.cache(step)

    def __matmul__(self, other: Transducer) -> Transducer:
        """The composition: both read the word, and their factors multiply."""
        cut = len(self.start)

        def step(state: State, word: str) -> tuple[State, float]:
            (a, x), (b, y) = self.step(state[:cut], word), other.step(state[cut:], word)
            return a + b, x * y

        return Transducer(self.start + other.start, step)


def modifier(kind: str) -> Transducer:
    """Counts down the words that ``kind`` still reaches and gives its factor to cores within."""
    def step(state: State, word: str) -> tuple[State, float]:
        left = REACH[kind] if word == kind else max(0, state[0] - 1)
        return (left,), FACTORS[kind] if state[0] and word in WEIGHTS else 1.0

    return Transducer((0,), step)


def core(kind: str) -> Transducer:
    """Gives the weight of an insult or a threat, and 1 for words that are not its own."""
    return Transducer((), lambda state, word: (state, WEIGHTS[kind] if word == kind else 1.0))


GRAMMAR = core("insult") @ core("threat") @ modifier("target") @ modifier("negation") @ modifier("report")


def clause_weight(clause: str, cues: dict[str, float] | None = None) -> float:
    """The weight that the grammar gives one lower-case clause; ``cues`` are learned insults with their weights."""
    cues = cues or {}
    words = [w.replace("'", "") for w in _WORD.findall(clause)]
    kinds = [CLASSES.get(w, "insult" if w in cues else "") for w in words]
    state, total, aimed = GRAMMAR.start, 0.0, "target" in kinds
    for word, kind in zip(words, kinds):
        state, factor = GRAMMAR.step(state, kind)
        if kind == "insult" or kind == "threat" and aimed:
            total += factor * cues.get(word, 1.0)
    return total


def text_weight(text: str | None, cues: dict[str, float] | None = None) -> float:
    """The sum over all clauses of a text; 0 for a null or empty text."""
    text, cues = (text or "").lower(), cues or {}
    words = set(_PART.findall(text))
    if _CORES.isdisjoint(words) and words.isdisjoint(cues):
        return 0.0
    return sum(clause_weight(clause, cues) for clause in _CLAUSE_END.split(text))


def grammar_weight(text: Column, cues: dict[str, float]) -> Column:
    """``text_weight`` of a column."""
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array((text_weight(t, cues) for t in texts.to_pylist()), pa.float64())

    return F.arrow_udf(weigh, DoubleType())(text.cast("string"))


def learn_cues(docs: DataFrame, known: DataFrame) -> dict[str, float]:
    """Words that mark toxic texts, with their weights, from at most ``LEARNED_TEXTS`` labelled texts.

    ``known`` has ``doc_id`` and ``toxic``. Which texts are taken depends on a hash of their ids alone. A word needs
    ``CUE_TEXTS`` toxic texts and a log odds ratio of ``CUE_EVIDENCE``; counts are smoothed by half a text.
    """
    taken = known.where(F.col("toxic").isin(0, 1)).orderBy(F.xxhash64("doc_id")).limit(LEARNED_TEXTS)
    parts = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(taken), "doc_id")
    sizes = taken.groupBy().agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    if not toxic or not clean:
        return {}
    counts = (texts.select("toxic", F.explode(parts).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("ones"), F.count("*").alias("n")).where(F.col("ones") >= CUE_TEXTS))
    evidence = F.log((F.col("ones") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("ones") + 0.5) / (clean + 1))
    found = counts.select("word", evidence.alias("evidence")).where(F.col("evidence") >= CUE_EVIDENCE)
    return {r.word: r.evidence / CUE_EVIDENCE for r in found.orderBy(F.desc("evidence"), "word").limit(MAX_CUES).collect()}


def fit_curve(weights: DataFrame, label: str = "toxic") -> tuple[float, float]:
    """Intercept and slope of a logistic curve from ``weight`` to the share of label 1.

    All labelled rows count. They reach the driver as counts per tenth of ``log(1 + weight)``, at most
    a few hundred rows. Without both labels the curve is the fixed ``-3 + 6 x``.
    """
    x = F.round(F.log1p("weight"), 1)
    rows = (weights.where(F.col(label).isin(0, 1)).groupBy(x.alias("x"))
            .agg(F.sum(label).alias("ones"), F.count(F.lit(1)).alias("n")).collect())
    ones, n = sum(r.ones for r in rows), sum(r.n for r in rows)
    if not 0 < ones < n:
        return -3.0, 6.0
    a, b = -3.0, 6.0
    for _ in range(50):  # Newton steps on the likelihood with a light pull of the slope towards 6
        ga, gb, haa, hab, hbb = 0.0, 0.1 * (6.0 - b), 1e-6, 0.0, 0.1
        for r in rows:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * r.x))))
            d, v = r.ones - r.n * p, r.n * p * (1 - p)
            ga, gb, haa, hab, hbb = ga + d, gb + d * r.x, haa + v, hab + v * r.x, hbb + v * r.x * r.x
        det = haa * hbb - hab * hab
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        size = max(1.0, abs(da), abs(db))
        a, b = a + da / size, max(0.0, b + db / size)
    return a, b


def curve(weight: Column, intercept: float, slope: float) -> Column:
    """The fitted probability for a grammar weight."""
    return 1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * F.log1p(weight))))


def in_training(doc_id: Column) -> Column:
    """Two thirds of the documents, by a checksum of their id; the rest is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(True))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Cues and curve learn from the labels of the training part alone. Rows stay as they are, repeated
    ones too; a null or empty text gets the score of a text without matches; a null ``doc_id`` has no
    label. Only ``doc_id`` and ``text`` are read, and no id, language or source enters a score.
    """
    known = labels.where(in_training(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = checkpointed(docs.select("doc_id", grammar_weight(F.col("text"), learn_cues(docs, known)).alias("weight")))
    intercept, slope = fit_curve(found.join(known, "doc_id"))
    score = curve(F.col("weight"), intercept, slope)
    return found.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), score.alias("score"),
                        F.when(score >= 0.7, 1).otherwise(0).alias("predicted"), "weight")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    weight = unused(docs, "toxicity_weight")
    known = labels.where(in_training(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    cues = learn_cues(docs, known)
    weighed = docs.select("doc_id", grammar_weight(F.col("text"), cues).alias("weight"))
    intercept, slope = fit_curve(weighed.join(known, "doc_id"))
    scored = docs.withColumn(weight, grammar_weight(F.col("text"), cues))
    return scored.where(curve(F.col(weight), intercept, slope) < threshold).drop(weight)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, learning from the ``toxic`` labels of the training part."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
