"""Toxicity scores from a weighted finite-state grammar of clauses.

A lexicon turns the words of a clause into symbols: insult, harm, intent, target, negation, reported
speech, or other. A cascade of small transducers rewrites them in the order of the words: negations
deny what follows them, intent, harm and a target make a threat, and reported speech takes the edge
off what it reports. Their composition is one automaton whose state at the end of a clause gives its
kind: denied, reported, insult or threat, each with or without somebody it is aimed at. Each kind has a
weight, and a text's score follows from the weights of its matched clauses. Isolated words score
nothing by themselves: an insult counts as the clause it stands in.

The grammar is given; the insults' stems beyond a short seed list, their strength, and the weights
of the kinds of clause are learned from labelled documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystep.llm.tables import free_name, written
from keystep.workers import ship_package

# Words of each class in English, German, French and Spanish. Insults match longer words that they begin, too.
INSULTING = ("idiot", "moron", "stupid", "dummkopf", "trottel", "imbécil", "imbécile", "connard", "estúpid")
HARMING = ("kill", "hurt", "destroy", "beat", "umbringen", "töten", "verprügeln", "tuer", "frapper", "matar", "pegar")
#: Threats whose verb is in two parts.
THREATENING = ("bring dich um", "bringe dich um", "mach dich fertig", "mache dich fertig")
OTHER, INSULT, HARM, INTENT, TARGET, OBJECT, NEGATION, REPORT, TURN, THREAT, DENIED, REPORTED = range(12)
LEXICON = {
    word: symbol
    for symbol, words in {
        TARGET: "you your yours he she they him her them du dir ihr er sie tu toi il elle ils tú ti usted él ella ellos",
        OBJECT: "dich euch ihn te vous os",
        INTENT: "will i'll we'll gonna going want werde werden wollen vais allons veux voy vamos quiero",
        NEGATION: "not no never don't won't isn't aren't nicht kein keine nie pas jamais aucun nunca jamás ningún",
        REPORT: "said says called wrote claimed sagte sagt nannte schrieb dit disait appelé dijo dice llamó escribió",
        TURN: "but aber sondern mais pero sino",
    }.items()
    for word in words.split()
}

# Each transducer maps (state, symbol) to (next state, symbol that the next transducer reads). Symbols
# without an entry are passed on, and leave the state as it is.
Transducer = dict[tuple[int, int], tuple[int, int]]

#: A negation denies the insults and harm after it, up to a "but". It doesn't reach an insult right
#: behind its target, which calls somebody names: "not now you idiot".
NEGATIONS: Transducer = {
    (0, NEGATION): (1, OTHER),
    (1, INSULT): (1, DENIED),
    (1, HARM): (1, OTHER),
    (1, TURN): (0, OTHER),
    (1, TARGET): (2, TARGET),
    (2, HARM): (1, OTHER),
    (2, TURN): (0, OTHER),
    **{(2, symbol): (1, symbol) for symbol in (OTHER, INSULT, INTENT, OBJECT, NEGATION, REPORT, THREAT)},
}
#: A threat is an intent, then harm, then whom it is for: "will kill you". Pronouns that are always
#: objects may stand before the verb: "werde dich umbringen", "te voy a matar".
THREATS: Transducer = {
    (0, INTENT): (1, OTHER),
    (0, OBJECT): (2, OBJECT),
    (1, OBJECT): (3, OBJECT),
    (2, INTENT): (3, OTHER),
    (3, HARM): (3, THREAT),
    (1, HARM): (4, OTHER),
    (4, TARGET): (1, THREAT),
    (4, OBJECT): (1, THREAT),
}
#: What is said to have been said weighs less, and if it was denied, nothing.
REPORTS: Transducer = {
    (0, REPORT): (1, OTHER),
    (1, INSULT): (1, REPORTED),
    (1, THREAT): (1, REPORTED),
    (1, DENIED): (1, OTHER),
}
#: The state is the worst that the clause has said so far, from nothing to a threat.
WORST: Transducer = {(state, symbol): (max(state, rank), symbol) for state in range(5) for rank, symbol in enumerate((DENIED, REPORTED, INSULT, THREAT), 1)}
AIMED: Transducer = {(0, symbol): (1, symbol) for symbol in (TARGET, OBJECT, THREAT)}


def compose(*transducers: Transducer) -> tuple[list[list[tuple[int, int]]], list[tuple[int, ...]]]:
    """The transducer in which each of ``transducers`` reads what the one before it writes.

    Returns, for each state and symbol, the next state and the last one's output, and for each state
    those of ``transducers``. State 0 is the start.
    """
    states = [(0,) * len(transducers)]
    numbers, table = {states[0]: 0}, []
    for now in states:  # grows as states are reached
        row = []
        for symbol in range(12):
            after = []
            for state, transducer in zip(now, transducers):
                state, symbol = transducer.get((state, symbol), (state, symbol))
                after.append(state)
            if tuple(after) not in numbers:
                numbers[tuple(after)] = len(states)
                states.append(tuple(after))
            row.append((numbers[tuple(after)], symbol))
        table.append(row)
    return table, states


CLAUSES, _STATES = compose(NEGATIONS, THREATS, REPORTS, WORST, AIMED)
#: Kinds of clause: denied, reported, insult and threat, each without and with a target.
KINDS = 8
#: The kind of a clause that ends in a state; below 0 if it matches nothing.
KIND_OF = [2 * (worst - 1) + aimed if worst else -1 for *_, worst, aimed in _STATES]
_CLAUSE_END = re.compile(r"[.,!?;:\n]")
_WORD = re.compile(r"[^\W\d_][\w'’]*")


@dataclass
class ToxicityModel:
    """Insults with their strength, and a weight for each kind of clause.

    An insult is a word, or a stem with a hyphen at its end, which stands for all longer words.
    """

    insults: dict[str, float] = field(default_factory=lambda: {form: 1.0 for w in INSULTING for form in (w, f"{w}-")})
    #: By kind, until labels say otherwise.
    weights: list[float] = field(default_factory=lambda: [w * aimed for w in (0.5, 1.0, 2.0, 5.0) for aimed in (1.0, 1.5)])
    bias: float = -1.5


class ClauseScorer:
    """Finds and scores the clauses of texts that hold an insult or a threat."""

    def __init__(self, model: ToxicityModel):
        self.model, self.weights = model, np.array(model.weights)
        self.stems = ahocorasick.Automaton()
        forms = {f: (INSULT, s) for f, s in model.insults.items()} | dict.fromkeys(HARMING, (HARM, 0.0)) | dict.fromkeys(THREATENING, (THREAT, 0.0))
        for stem in {f.rstrip("-") for f in forms}:
            self.stems.add_word(stem, (len(stem), forms.get(stem), forms.get(f"{stem}-")))
        self.stems.make_automaton()

    def features(self, text: str | None) -> np.ndarray:
        """The summed strength of the matched clauses, by kind."""
        kinds = np.zeros(KINDS)
        text = (text or "").lower()
        hits = [
            (end - n + 1, *found)
            for end, (n, word, longer) in self.stems.iter(text)
            if (end < n or not text[end - n].isalpha()) and (found := longer if text[end + 1 : end + 2].isalpha() else word)
        ]
        hits.sort(key=itemgetter(0))  # of those at one place, the longest stays last
        places = [at for at, *_ in hits]
        done = 0
        for first, at in enumerate(places):
            if at < done:
                continue  # in the clause of an earlier hit
            start = max(text.rfind(c, done, at) for c in ".,!?;:\n") + 1 or done
            done = m.start() if (m := _CLAUSE_END.search(text, at)) else len(text)
            symbols = {p: (symbol, strength) for p, symbol, strength in hits[first : bisect_left(places, done)]}
            state, total = 0, 0.0
            for m in _WORD.finditer(text, start, done):
                symbol, strength = symbols.get(m.start()) or (LEXICON.get(m[0], OTHER), 0.0)
                state, written_symbol = CLAUSES[state][symbol]
                total += strength + (written_symbol == THREAT)
            if (kind := KIND_OF[state]) >= 0:
                kinds[kind] += total
        return kinds

    def score(self, text: str | None) -> float:
        """0 to 1; the higher, the likelier the text is toxic."""
        return float(1 / (1 + np.exp(-(self.model.bias + np.log1p(self.features(text)) @ self.weights))))


def _fit_weights(features: np.ndarray, labels: np.ndarray, start: ToxicityModel) -> tuple[list[float], float]:
    """Logistic regression by Newton's method, drawn to the weights that the grammar starts with."""
    x = np.c_[np.log1p(features), np.ones(len(features))]
    prior = np.array([*start.weights, start.bias])
    w, pull = prior.copy(), np.full(len(prior), 0.1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + pull * (w - prior)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
    return w[:-1].tolist(), float(w[-1])


def _stem_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean documents each word occurs, and each stem of 3 to 12 letters of a longer word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())

        def flush() -> pa.RecordBatch:
            stems = list(counts[0].keys() | counts[1].keys())
            out = pa.record_batch([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)], ["stem", "toxic", "clean"])
            counts[0].clear(), counts[1].clear()
            return out

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = {w for w in _WORD.findall((text.as_py() or "").lower()) if len(w) > 2}
                stems = {f"{w[:n]}-" for w in words for n in range(3, min(len(w), 13))}
                counts[0 if toxic.as_py() else 1].update(words | stems)
                if len(counts[0]) + len(counts[1]) > 300_000:
                    yield flush()
        yield flush()

    return labelled.select("text", "toxic").mapInArrow(counted, "stem string, toxic bigint, clean bigint").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_stems: int = 1000, least_share: float = 0.02) -> ToxicityModel:
    """Learn insults and clause weights from at most ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are left out). The sample holds
    the documents whose ids hash lowest. A word or stem is learned if at least ``least_share`` of the
    toxic documents (and five) have it and clean documents have it at most a twentieth as often.
    Of stems that begin each other, that which tells the labels apart best is taken. Without documents of both labels, the grammar's own words and
    weights are returned.
    """
    ship_package(docs.sparkSession)
    key = free_name(docs, "labelled_id")
    sample = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(key)).agg(F.max("toxic").alias("toxic"))
    sample = written(sample.orderBy(F.xxhash64(key), key).limit(max_documents), "labelled-sample")
    texts = docs.select(F.col("doc_id").alias(free_name(docs, "id")), F.col("text").cast("string").alias("text"))
    labelled = written(texts.join(sample, F.col(texts.columns[0]) == F.col(key)).select("text", "toxic"), "labelled-texts")
    sizes = dict(map(tuple, labelled.groupBy("toxic").count().collect()))
    model = ToxicityModel()
    if len(sizes) < 2:
        return model
    toxic, clean, learned = sizes[1], sizes[0], set()
    often = _stem_counts(labelled).where((F.col("toxic") >= max(5, least_share * toxic)) & (F.col("clean") / clean <= F.col("toxic") / toxic / 20))
    best = F.col("toxic") / toxic - 5 * F.col("clean") / clean
    for form, a, b in map(tuple, often.orderBy(best.desc(), F.col("stem").endswith("-"), F.length("stem").desc(), "stem").limit(max_stems).collect()):
        stem = form.rstrip("-")
        if not any(stem.startswith(s) or s.startswith(stem) for s in learned):
            learned.add(stem)
            model.insults[form] = float(np.log((a + 0.5) / (toxic + 1)) - np.log((b + 0.5) / (clean + 1))) / 4

    schema = "toxic int, features array<double>"
    rows = _with_scorer(labelled.select("text", "toxic"), model, lambda s, batch: [batch.column(1).cast(pa.int32()), pa.array([s.features(t.as_py()).tolist() for t in batch.column(0)], pa.list_(pa.float64()))], schema).collect()
    model.weights, model.bias = _fit_weights(np.array([r.features for r in rows]), np.array([r.toxic for r in rows]), model)
    return model


def _with_scorer(df: DataFrame, model: ToxicityModel, columns, schema: str) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ClauseScorer(model)
        for batch in batches:
            yield pa.record_batch(columns(scorer, batch), names)

    return df.mapInArrow(run, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every document; only its text counts.

    ``predicted`` is 1 from a score of 0.5. Null and empty texts match no clause.
    """
    ship_package(docs.sparkSession)

    def scored(scorer: ClauseScorer, batch: pa.RecordBatch) -> list[pa.Array]:
        scores = [scorer.score(t.as_py()) for t in batch.column(1)]
        return [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())]

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return _with_scorer(texts, model, scored, "doc_id bigint, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without those whose text is predicted toxic."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("boolean")
    def toxic(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ClauseScorer(model)
        for texts in batches:
            yield pd.Series([scorer.score(t) >= 0.5 for t in texts], dtype=bool)

    return docs.where(~toxic(F.col("text").cast("string")))
