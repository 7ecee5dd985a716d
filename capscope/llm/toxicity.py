"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols (insult, harm, intent, target, negation, reported speech), and a clause
is read by the composition of four small weighted transducers.  An insult or threat counts for
more when it is aimed at someone, and for less when it is negated or reported.  The insults
and their weights are learned from labelled documents, as whole words and as stems; the words
with a grammatical role are listed below.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capscope.llm.common import store

SYMBOLS = ("word", "insult", "harm", "intent", "target", "object", "negation", "report")
#: Words with a role in the grammar: English, German, French, Spanish.
ROLES = {
    "harm": "kill hurt murder stab shoot beat destroy töten umbringen schlagen verletzen "
            "tuer frapper détruire blesser matar golpear destruir herir",
    "intent": "will gonna shall should werde wirst sollst vais vas devrais voy vas debería",
    "target": "you your yourself they them she he people du ihr sie tu toi vous ils elles "
              "tú ti usted ustedes ellos ellas",
    "object": "dich dir euch te",
    "negation": "not never no nobody isn't aren't nicht kein keine nie pas jamais aucun no nunca ningún",
    "report": "said says called wrote quoted claimed sagte sagt nannte schrieb dit disait appelé écrit "
              "dijo dice llamó escribió",
}
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.,;:!?\n]")
CLAUSE_END = frozenset(".,;:!?\n")
STEM_LENGTHS = (4, 5)
#: Weight of a completed threat, in the log-odds units of the learned insults, where the labels show none.
THREAT_WEIGHT = 4.0
MAX_WEIGHT = 8.0
#: Plain words that a worker remembers to skip; it then starts afresh.
REMEMBERED_WORDS = 250_000
#: Terms that a task counts before it passes its counts on.
COUNTED_TERMS = 200_000


@dataclass(frozen=True)
class Transducer:
    """``arcs[state, symbol] = (next state, factor)``; a missing arc stays and multiplies by one."""

    start: object
    states: tuple
    arcs: dict

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, 1.0))


def negation(scope: int = 3, factor: float = 0.5) -> Transducer:
    """A negation weakens what follows within ``scope`` words."""
    arcs = {}
    for left, symbol in product(range(scope + 1), SYMBOLS):
        weaker = left and symbol in ("insult", "harm", "target", "object")
        arcs[left, symbol] = (scope if symbol == "negation" else max(0, left - 1), factor if weaker else 1.0)
    return Transducer(0, tuple(range(scope + 1)), arcs)


def reported(factor: float = 0.6) -> Transducer:
    """What a clause reports counts for less."""
    return Transducer("own", ("own", "told"), {
        ("own", "report"): ("told", 1.0), **{("told", s): ("told", factor) for s in ("insult", "harm", "target", "object")}})


def aimed(factor: float = 1.5) -> Transducer:
    """An insult after a target counts for more."""
    return Transducer("open", ("open", "aimed"), {
        ("open", "target"): ("aimed", 1.0), ("open", "object"): ("aimed", 1.0), ("aimed", "insult"): ("aimed", factor)})


def threat() -> Transducer:
    """Harm counts when a person follows it, or when it is announced to one named before: "werde dich schlagen".

    Neither harm to things nor a person alone ever counts.
    """
    arcs = {(state, symbol): (state, 0.0) for state in ("calm", "faced", "meant", "facing") for symbol in ("target", "object")}
    arcs |= {(state, "harm"): ("pending", 0.0) for state in ("calm", "faced", "meant", "pending")}
    arcs |= {("calm", "object"): ("faced", 0.0), ("meant", "object"): ("facing", 0.0), ("calm", "intent"): ("meant", 1.0),
             ("faced", "intent"): ("facing", 1.0), ("facing", "harm"): ("calm", 1.0),
             ("pending", "target"): ("calm", 1.0), ("pending", "object"): ("calm", 1.0), ("pending", "word"): ("calm", 1.0)}
    return Transducer("calm", ("calm", "faced", "meant", "facing", "pending"), arcs)


def compose(*parts: Transducer) -> Transducer:
    """One transducer that runs all parts side by side and multiplies their factors."""
    states, arcs = tuple(product(*(p.states for p in parts))), {}
    for state, symbol in product(states, SYMBOLS):
        steps = [p.step(s, symbol) for p, s in zip(parts, state, strict=True)]
        arcs[state, symbol] = tuple(s for s, _ in steps), math.prod(f for _, f in steps)
    return Transducer(tuple(p.start for p in parts), states, arcs)


GRAMMAR = compose(negation(), reported(), aimed(), threat())


@dataclass
class Model:
    """Learned insults (words, and stems ending in ``*``) with weights, and the score's calibration."""

    insults: dict[str, float]
    slope: float = 2.0
    offset: float = -3.0
    threat: float = THREAT_WEIGHT

    def __post_init__(self):
        self.known = {w: (role, self.threat if role in ("harm", "target", "object") else 0.0)
                      for role, words in ROLES.items() for w in words.split()}
        self.loud = {w for w, (role, _) in self.known.items() if role == "harm"}
        self.plain: set[str] = set()

    def _learn(self, words: set[str]) -> None:
        """Sort words not met before into insults and plain ones."""
        if len(self.plain) > REMEMBERED_WORDS:
            self.plain.clear()
        for word in words:
            weight = max(self.insults.get(t, 0.0) for t in terms_of(word))
            if weight > 0:
                self.known[word] = ("insult", weight)
                self.loud.add(word)
            else:
                self.plain.add(word)

    def evidence(self, text: str | None) -> float:
        """Summed weight of the clauses of a text."""
        tokens = TOKEN.findall((text or "").lower())
        words = set(tokens)
        self._learn(words - self.plain - self.known.keys())
        if self.loud.isdisjoint(words):
            return 0.0
        total, state = 0.0, GRAMMAR.start
        for token in tokens:
            if token in CLAUSE_END:
                state = GRAMMAR.start
                continue
            symbol, weight = self.known.get(token, ("word", 0.0))
            state, factor = GRAMMAR.arcs[state, symbol]
            total += weight * factor
        return total

    def score(self, text: str | None) -> float:
        """Probability-like score between 0 and 1; empty texts have that of no evidence."""
        return 1 / (1 + math.exp(-self.slope * math.log1p(self.evidence(text)) - self.offset))


def terms_of(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


def _sketch(text: str | None) -> int:
    """Smallest hash of the four-word shingles: near copies mostly share it."""
    words = (text or "").encode().split()
    return min((xxhash.xxh64_intdigest(b" ".join(words[i:i + 4])) for i in range(max(1, len(words) - 3))), default=0) >> 1


def fit(docs: DataFrame, labels: DataFrame, sample: int = 16_000) -> Model:
    """Learn insults from labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; NULL rows are skipped, and a document that
    is labelled both ways counts as toxic).  At most ``sample`` documents, chosen by a hash of
    their id, are read; near copies among them count once.  A term is kept when its share of
    toxic documents stands out by more than chance would give among all terms tried; a stem must
    also owe no more than half of its uses to one word.  Without toxic examples the model knows only threats.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    sketch = F.arrow_udf(lambda texts: pa.array([_sketch(t.as_py()) for t in texts], pa.int64()), "long")
    # The broadcast side has at most `sample` rows of two numbers.
    rows = store(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                 .select("toxic", "text", sketch("text").alias("sketch"))
                 .groupBy("sketch", "toxic").agg(F.min("text").alias("text")), "labelled")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {0: Counter(), 1: Counter()}

        def counted() -> pa.RecordBatch:
            terms = list(counts[1] | counts[0])
            found = pa.record_batch([terms, [counts[1][t] for t in terms], [counts[0][t] for t in terms]],
                                    schema=pa.schema([("term", pa.string()), ("bad", pa.int64()), ("good", pa.int64())]))
            counts[0].clear(), counts[1].clear()
            return found

        for batch in batches:
            for toxic, text in zip(*batch.columns, strict=True):
                words = set(TOKEN.findall((text.as_py() or "").lower())) - CLAUSE_END
                counts[int(toxic.as_py() > 0)].update({t for w in words for t in terms_of(w)})
                if len(counts[0]) + len(counts[1]) > COUNTED_TERMS:
                    yield counted()
        yield counted()

    sizes = {r["toxic"]: r["count"] for r in rows.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    bad, good = sizes.get(True, 0), sizes.get(False, 0)
    if not bad or not good:
        return Model({})
    terms = store(rows.select("toxic", "text").mapInArrow(count_terms, "term string, bad long, good long")
                  .groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad >= 3"), "terms")
    tried = max(1, terms.count())
    found = _standing_out(terms, bad, good, tried).collect()  # terms of the sample that mark toxic texts
    uses = _uses(rows.where("toxic > 0").select("text"), {r["term"] for r in found})
    # A passage that several documents share gives its words one context, however often it is copied.
    checked = terms.join(F.broadcast(uses), "term").where("of_one_word * 2 <= contexts or term not like '%*'").withColumn("bad", F.least("bad", "contexts"))
    model = Model({r["term"]: min(MAX_WEIGHT, r["weight"]) for r in _standing_out(checked, bad, good, tried).collect()},
                  threat=_threat_weight(rows, bad, good))
    evidence = F.arrow_udf(lambda texts: pa.array([model.evidence(t.as_py()) for t in texts], pa.float64()), "double")
    seen = rows.select("toxic", evidence("text").alias("evidence")).toPandas()  # at most `sample` pairs of numbers
    model.slope, model.offset = _calibrate(np.log1p(seen["evidence"].to_numpy()), seen["toxic"].to_numpy() > 0, model)
    return Model(model.insults, model.slope, model.offset, model.threat)


def _threat_weight(rows: DataFrame, bad: int, good: int) -> float:
    """Log-odds of toxic documents among those with a threat, as for insults; the default if fewer than three have one."""
    plain = Model({})
    threatens = F.arrow_udf(lambda texts: pa.array([plain.evidence(t.as_py()) > 0 for t in texts], pa.bool_()), "boolean")
    seen = {r["toxic"]: r["count"] for r in rows.where(threatens("text")).groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    b, g = seen.get(True, 0), seen.get(False, 0)
    if b + g < 3:
        return THREAT_WEIGHT
    return min(MAX_WEIGHT, max(0.0, math.log((b + 0.5) / (g + 0.5)) - math.log(bad / good)))


def _standing_out(terms: DataFrame, bad: int, good: int, tried: int) -> DataFrame:
    """Terms, with weights, whose toxic share is higher than chance gives to one in ``tried``; clearest first."""
    base, b, g = bad / (bad + good), F.col("bad"), F.col("good")
    share = b / (b + g)
    gain = b * F.log(share / base) + F.when(g > 0, g * F.log((1 - share) / (1 - base))).otherwise(0)
    weight = F.log((b + 0.5) / (g + 0.5)) - math.log(bad / good)
    return (terms.select("term", weight.alias("weight"), gain.alias("gain"))
            .where((F.col("gain") > math.log(tried)) & (F.col("weight") > 2)).orderBy(F.desc("gain"), "term"))


def _uses(texts: DataFrame, terms: set[str]) -> DataFrame:
    """For each term, the different neighbours of its words, and those of the commonest one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for text in batch.column(0).to_pylist():
                words = ["", *TOKEN.findall((text or "").lower()), ""]
                known = {w: t for w in set(words) if (t := [t for t in terms_of(w) if t in terms])}
                seen.update((t, w, f"{words[i - 1]} {words[i + 1]}") for i, w in enumerate(words) for t in known.get(w, ()))
            yield pa.record_batch(list(zip(*seen, strict=True)) or [[], [], []],
                                  schema=pa.schema([(c, pa.string()) for c in ("term", "word", "context")]))

    found = texts.mapInArrow(find, "term string, word string, context string").distinct()
    return (found.groupBy("term", "word").count().groupBy("term")
            .agg(F.sum("count").alias("contexts"), F.max("count").alias("of_one_word")))


def _calibrate(x: np.ndarray, y: np.ndarray, prior: Model) -> tuple[float, float]:
    """Logistic regression on one feature, drawn to the default slope and offset where rows say little."""
    rows, start = np.stack([x, np.ones_like(x)], axis=1), np.array([prior.slope, prior.offset])
    w = start.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-rows @ w))
        slope = rows.T @ (p - y) + (w - start)
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2), slope)
    return max(0.1, float(w[0])), float(w[1])


def score(text: Column, model: Model) -> Column:
    """Toxicity of each text between 0 and 1, read whole; NULL counts as empty."""
    return F.arrow_udf(lambda texts: pa.array([model.score(t.as_py()) for t in texts], pa.float64()), "double")(text)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, unchanged."""
    return docs.where(score(docs["text"], model) < threshold)
