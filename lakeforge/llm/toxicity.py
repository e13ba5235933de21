"""Toxicity scores from a weighted finite-state grammar of clauses.

Five small transducers read the words of a clause side by side: insult, threat, target (someone addressed or
named by a pronoun), negation and reported speech. Their product is one automaton whose end state says what the
clause did, such as "insults a target" or "reports an insult". A text's score rests on its matched clauses,
so "he said you are an idiot" weighs less than "you are an idiot", and a cue alone weighs nothing.

The insults are learned from labelled texts as whole words and word beginnings, which covers inflected forms.
The weights of clause kinds start from fixed values and are fitted to the same texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeforge.llm.common import in_sample
from lakeforge.llm.languages import held_out
from lakeforge.llm.shingles import mix, word_shingles
from lakeforge.sources.tables import read_table

#: Cue words in English, German, French and Spanish.
TARGETS = "you your yours youre u he she they him her them du dich dir ihr euch sie tu te toi vous il elle ils usted tú ustedes él ella ellos".split()
NEGATIONS = "not no never nobody isnt arent dont doesnt cannot cant wont nicht kein keine nie ne pas jamais aucun nunca ningún tampoco".split()
REPORTS = "said says say saying wrote writes called calls claimed quoted alleged sagte sagt nannte schrieb dit écrit appelé dijo dice escribió llamó".split()
THREATS = "kill murder hurt destroy stab shoot burn strangle töte töten umbringen schlagen tuer tuerai frapper brûler matar mataré golpear quemar".split()

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n,]")
#: Labelled texts to learn from, and the shortest word beginning that may stand for an insult.
SAMPLE_TEXTS, SHORTEST = 8_000, 3
TOXIC = 0.7


@dataclass
class Transducer:
    """Moves to ``after`` on its symbol and keeps its state on all others."""
    symbol: str
    after: int = 1

    def step(self, state: int, symbol: str) -> int:
        return self.after if symbol == self.symbol else state


@dataclass
class Guarded(Transducer):
    """Like its base, but notes whether a guard (negation, report) was read before its symbol. A pause ends a guard:
    "No, you are ..." denies nothing."""
    guards: tuple[str, ...] = ()

    def step(self, state: int, symbol: str) -> int:
        # 0: nothing, 1: matched plainly, 2 + g: guard g is open, 2 + n + g: matched under guard g.
        n = len(self.guards)
        if symbol == "pause" and state in range(2, 2 + n):
            return 0
        if symbol in self.guards and state in (0, *range(2, 2 + n)):
            return 2 + self.guards.index(symbol)
        if symbol == self.symbol and state != 1:
            return 1 if state == 0 else state + n if state < 2 + n else state
        return state


#: The composed grammar: an insult and a threat, each plain, negated or reported, and a target.
PARTS = (Guarded("insult", guards=("negation", "report")), Guarded("threat", guards=("negation", "report")), Transducer("target"))
KINDS = ("insult", "insult at target", "negated insult", "reported insult", "threat at target", "guarded threat")
#: Weight of each kind before any labelled text is seen.
PRIOR = np.array([3.0, 4.0, 1.0, 1.0, 3.0, 0.5])
PRIOR_BIAS = -4.0


def compose(parts: tuple[Transducer, ...]) -> dict[tuple[int, ...], dict[str, tuple[int, ...]]]:
    """The reachable states of all parts read side by side, with the next state for each symbol."""
    table, open_states = {}, [tuple(0 for _ in parts)]
    while open_states:
        state = open_states.pop()
        if state not in table:
            table[state] = {s: tuple(p.step(x, s) for p, x in zip(parts, state))
                            for s in ("insult", "threat", "target", "negation", "report", "pause")}
            open_states += table[state].values()
    return table


def clause_kind(state: tuple[int, ...]) -> int | None:
    """The position in ``KINDS`` of what a clause that ends in ``state`` did; None if it matched nothing."""
    insult, threat, target = state
    if insult == 1:
        return 1 if target else 0
    if insult >= 4:
        return insult - 2
    if threat == 1:
        return 4 if target else None
    return 5 if threat >= 4 else None


GRAMMAR = compose(PARTS)


class Lexicon(dict):
    """The grammar's symbol of each token, None for most. Remembers the words it has met, up to a limit."""

    def __init__(self, model: ToxicityModel, limit: int = 300_000):
        cues = {"target": TARGETS, "negation": NEGATIONS, "report": REPORTS, "threat": THREATS, "end": ".!?;:\n", "pause": ","}
        self.cues = {w: s for s, ws in cues.items() for w in ws} | dict.fromkeys(model.words, "insult")
        self.beginnings, self.limit = tuple(model.beginnings), limit

    def __missing__(self, word: str) -> str | None:
        if len(self) >= self.limit:
            self.clear()
        symbol = self[word] = self.cues.get(word) or ("insult" if word.startswith(self.beginnings) else None)
        return symbol


@dataclass
class ToxicityModel:
    beginnings: frozenset[str] = frozenset()
    words: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=PRIOR.copy)
    bias: float = PRIOR_BIAS

    def clauses(self, text: str, lexicon: Lexicon) -> np.ndarray:
        """How many clauses of each kind a text has. Clauses end at . ! ? ; : and line breaks."""
        counts, start = np.zeros(len(KINDS)), tuple(0 for _ in PARTS)
        symbols = [lexicon[w] for w in TOKEN.findall(text.lower())]
        if "insult" not in symbols and "threat" not in symbols:
            return counts
        state = start
        for symbol in [*symbols, "end"]:
            if symbol == "end":
                kind = clause_kind(state)
                if kind is not None:
                    counts[kind] += 1
                state = start
            elif symbol:
                state = GRAMMAR[state][symbol]
        return counts

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability of toxicity for rows of clause counts; more clauses of a kind add less and less."""
        return 1 / (1 + np.exp(-np.clip(np.log2(1 + counts) @ self.weights + self.bias, -30, 30)))


def learn_insults(texts: list[str], toxic: np.ndarray, least: float = 25.0) -> tuple[frozenset[str], frozenset[str]]:
    """(beginnings, words) that mark toxic texts: those at least 95 % of whose texts are toxic, with a
    log-likelihood ratio of ``least``. A shorter beginning replaces the longer ones that it covers."""
    seen, counts = [Counter(), Counter()], [0, 0]
    for text, label in zip(texts, toxic):
        words = {w for w in TOKEN.findall(text.lower()) if len(w) >= SHORTEST}
        forms = {w[:n] for w in words for n in range(SHORTEST, min(7, len(w)) + 1)} | {w + "$" for w in words}
        seen[int(label)].update(forms)
        counts[int(label)] += 1
    if not all(counts):
        return frozenset(), frozenset()
    share, found = counts[1] / sum(counts), {}
    for form, bad in seen[1].items():
        good = seen[0][form]
        if bad >= 19 * good:
            ratio = 2 * (bad * math.log(bad / (bad + good) / share) + (good and good * math.log(good / (bad + good) / (1 - share))))
            if ratio >= least:
                found[form] = bad
    kept: set[str] = set()
    for form in sorted(found, key=lambda f: (f.endswith("$"), len(f), f)):
        if not any(form[:n] in kept for n in range(SHORTEST, len(form))):
            kept.add(form)
    # A beginning grows as long as one longer form stands for nearly all of its texts.
    grown, longer = set(), {}
    for form in found:
        longer.setdefault(form[:-1], []).append(form)
    words = [f for f in found if f.endswith("$")]
    for form in kept:
        while not form.endswith("$"):
            whole = [w for w in words if w.startswith(form) and found[w] >= 0.9 * found[form]]
            further = whole or [f for f in longer.get(form, []) if found[f] >= 0.9 * found[form]]
            if not further:
                break
            form = further[0]
        grown.add(form)
    return frozenset(f for f in grown if not f.endswith("$")), frozenset(f[:-1] for f in grown if f.endswith("$"))


def distinct_texts(texts: list[str]) -> list[int]:
    """Positions of the texts with words, without copies and near copies of earlier ones, which would make
    any word of a text that is copied often look telling."""
    seen, kept = set(), []
    for i, text in enumerate(texts):
        _, grams = word_shingles(pa.array([text]), 3)
        if len(grams):
            sketch = {(k, int(mix(grams + np.uint64(k)).min())) for k in range(3)}
            if seen.isdisjoint(sketch):
                kept.append(i)
            seen |= sketch
    return kept


def train_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Learn insults and clause weights. Weights stay near their fixed start where texts say little."""
    labels, kept = np.array(toxic, float), distinct_texts(texts)
    texts, labels = [texts[i] for i in kept], labels[kept]
    model = ToxicityModel(*learn_insults(texts, labels))
    lexicon = Lexicon(model)
    x = np.log2(1 + np.stack([model.clauses(t, lexicon) for t in texts])) if texts else np.zeros((0, len(KINDS)))
    start = np.append(PRIOR, PRIOR_BIAS)
    x, w = np.hstack([x, np.ones((len(x), 1))]), start.copy()
    for _ in range(25):  # Newton steps of logistic regression with a pull towards the start
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - labels) + 0.1 * (w - start))
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit a model on at most ``sample`` labelled texts, drawn by hash of the id. Without labels of both
    kinds the model knows only threats."""
    known = labels.where(F.col(label_col).isNotNull())
    chosen = (known.where(in_sample(F.xxhash64(id_col), known.count(), sample)).groupBy(id_col).agg(F.max(label_col).alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample))
    rows = (docs.select(id_col, F.col(text_col).alias("_text")).where("_text is not null").join(F.broadcast(chosen), id_col)
            .select("_text", "_label").orderBy(F.xxhash64(id_col), "_text").toLocalIterator())
    texts, toxic = zip(*((r[0], r[1]) for r in rows)) if (rows := list(rows)) else ((), ())
    return train_toxicity(list(texts), list(toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, for each whole text. Null and empty texts get the score of a
    text without any match. All rows and columns are kept; a column named toxicity is replaced."""
    columns = [c for c in docs.columns if c != "toxicity"]
    schema, at = docs.select(*columns, F.lit(0.0).alias("toxicity")).schema, columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model)
        for batch in batches:
            texts = batch.column(at)
            counts = [model.clauses(texts[i].as_py() or "", lexicon) for i in range(len(texts))]
            scores = model.score(np.array(counts).reshape(-1, len(KINDS)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*columns, "toxicity"])

    return docs.select(*columns).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = learn_toxicity(docs, labels.where(~held_out("doc_id", 3, 1)))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))
