"""Scores texts for toxicity with a weighted finite-state grammar over their clauses.

A lexicon turns words into symbols: insult, slur, threat, target, negation, report.
A slur is a word that only insults where a text has several of them.
Transducers then read each clause in turn and mark an insult or threat as aimed
at someone, who may be named before or after it, negated, or reported from
someone else. What comes out is weighted. A single word is never enough: an
insult or threat must be aimed, or a text must hold several. The lexicon's
insults and all weights are learned from labelled texts, within these limits.
"""

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.llm.labelled import fitted, held_out
from balmarket.llm.text import FOLD, per_text, spare_name, words
from balmarket.sources.tables import read_table

INSULTS = "idiot moron scum loser clown trash worthless pathetic disgusting stupid"
THREATS = "kill hurt destroy strangle umbringen töten matar tuer"
TARGETS = "you your he she they him her them du ihr dich sie tu vous toi usted tú ustedes"
NEGATIONS = "not never no nobody nicht kein keine nie pas jamais ne nunca jamás ningún"
REPORTS = "said says called wrote quote allegedly sagte schrieb dit écrit dijo escribió"

# Clauses end at these characters; everything else but words is blank.
CLAUSE_END = re.compile(rb"[.!?;:\n]+")

# Prefix lengths in bytes at which the lexicon may hold a stem; short ones would also begin unrelated words.
STEMS = (6, 8)

# A learned stem needs at least so many toxic training texts that no other stem explains, and so small a share of
# clean ones. It needs more where so many stems are tried that one of them may be in toxic texts only by chance.
LEAST_TEXTS, MOST_CLEAN, MOST_BY_CHANCE = 3, 0.1, 0.05
MOST_STEMS = 2000

# Training texts of each label; their words are held on the driver while it learns.
TRAINING_ROWS = 1500

# What each symbol learned from labels needs in a text: so many words of one stem.
LEARNED = {"I": 1, "S": 3}
MARKED = "IST"

# Slurs count within stretches of so many words, as a longer text has some of their stems by chance.
SLURS_PER_WORDS = 500

# How many words an influence reaches.
REACH = 4

OUTCOMES = [
    f"{kind}{aimed}{negated}{reported}"
    for kind in MARKED for aimed in ("", "+aimed") for negated in ("", "+negated") for reported in ("", "+reported")
]
# Before any data: log-odds of a clean text, and of each outcome by its marks.
PRIOR_BASE = -4.0
PRIOR = {"I": 3.0, "S": 1.0, "T": 2.0, "aimed": 2.5, "negated": -2.5, "reported": -2.5}
PRIOR_WEIGHTS = np.array([sum(PRIOR[part] for part in o.split("+")) for o in OUTCOMES] + [PRIOR_BASE])
PREDICTED_FROM = 0.3
# What one outcome may add at most to the base: less than a prediction needs, unless it is aimed, meant and said here.
ALONE = np.log(PREDICTED_FROM / (1 - PREDICTED_FROM)) - 0.2
DECISIVE = np.array([o in ("I+aimed", "T+aimed") for o in OUTCOMES])


class Marker:
    """A transducer that marks insults, slurs and threats standing within ``REACH`` words after its trigger.

    Its states are the words still in reach, 0 outside; a clause begins in 0.
    """

    def __init__(self, trigger: str, mark: str):
        self.trigger, self.mark = trigger, mark

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        if symbol == self.trigger:
            return REACH, symbol
        if state and symbol[0] in MARKED:
            return state - 1, f"{symbol}+{self.mark}"
        return max(0, state - 1), symbol


class Grammar:
    """The composition of markers: one machine whose states are the markers' states together."""

    def __init__(self, *markers: Marker):
        self.markers = markers
        self.arcs: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]] = {}

    def read(self, clause: list[str]) -> list[str]:
        """The marked insults and threats of a clause, given as symbols."""
        state, found = (0,) * len(self.markers), []
        for symbol in clause:
            arc = self.arcs.get((state, symbol))
            if arc is None:
                states, out = [], symbol
                for marker, own in zip(self.markers, state):
                    after, out = marker.step(own, out)
                    states.append(after)
                arc = self.arcs[state, symbol] = tuple(states), out
            state, out = arc
            if out[0] in MARKED:
                found.append(out)
        return found


class Clauses:
    """The whole grammar: one machine reads a clause from its end, for targets that follow, the other from its start."""

    def __init__(self):
        self.back = Grammar(Marker("P", "aimed"))
        self.forth = Grammar(Marker("P", "aimed"), Marker("N", "negated"), Marker("R", "reported"))

    def read(self, clause: list[str]) -> list[str]:
        """The marked insults, slurs and threats of a clause, given as symbols."""
        followed = self.back.read(clause[::-1])[::-1]
        found = []
        for after, before in zip(followed, self.forth.read(clause)):
            aimed = "+aimed" in after and "+aimed" not in before
            found.append(before[0] + "+aimed" + before[1:] if aimed else before)
        return found


def grammar() -> Clauses:
    return Clauses()


def stem_codes(tokens: list[bytes]) -> np.ndarray:
    """The words' first eight bytes as numbers; a shorter word is filled with zeros."""
    return np.array(tokens, "S8").view(">u8").astype(np.uint64) if tokens else np.empty(0, np.uint64)


def cut(codes: np.ndarray, size: int) -> np.ndarray:
    """The codes of the words' first ``size`` bytes."""
    return codes & np.uint64((1 << 64) - (1 << (64 - 8 * size)))


class Lexicon:
    """Symbols of words: fixed lists, and insults and slurs by stem."""

    def __init__(self, stems: dict[tuple[str, int], list[int]]):
        self.stems = {key: np.sort(np.array(codes, np.uint64)) for key, codes in stems.items() if codes}
        lists = {"T": THREATS, "P": TARGETS, "N": NEGATIONS, "R": REPORTS, "I": INSULTS}
        self.fixed = {word: symbol for symbol, listed in lists.items() for word in words(listed.encode())}
        marked = [w for w, symbol in self.fixed.items() if symbol in "IT"]
        self.alarms = np.unique(stem_codes(marked))

    def alarming(self, codes: np.ndarray) -> np.ndarray:
        """Which words may be insults or threats."""
        found = np.isin(codes, self.alarms)
        for (_, size), stems in self.stems.items():
            found |= np.isin(cut(codes, size), stems)
        return found

    def symbols(self, tokens: list[bytes]) -> list[str]:
        codes = stem_codes(tokens)
        found = {symbol: np.zeros(len(tokens), bool) for symbol in LEARNED}
        for (symbol, size), stems in self.stems.items():
            found[symbol] |= np.isin(cut(codes, size), stems)
        fixed = [self.fixed.get(t, "-") for t in tokens]
        return np.where(found["I"], "I", np.where(found["S"] & (np.array(fixed) == "-"), "S", fixed)).tolist()


def worst_stretch(places: list[int], slurs: list[str], weights: np.ndarray) -> Counter:
    """The slurs of the stretch of ``SLURS_PER_WORDS`` words that weighs most; ``places`` are their words' ascending numbers."""
    kinds = [k for k, outcome in enumerate(OUTCOMES) if outcome[0] == "S"]
    upto = np.zeros((len(slurs) + 1, len(kinds)), np.int64)
    upto[np.arange(1, len(slurs) + 1), [OUTCOMES.index(s) - kinds[0] for s in slurs]] = 1
    upto = np.cumsum(upto, axis=0)
    first = np.searchsorted(places, np.array(places) - SLURS_PER_WORDS, side="right")
    held = upto[1:] - upto[first]
    worst = held[(np.log2(1 + held) @ weights[kinds]).argmax()]
    return Counter({OUTCOMES[k]: int(n) for k, n in zip(kinds, worst) if n})


def outcomes(texts: list[bytes], lexicon: Lexicon, machine: Clauses, weights: np.ndarray = PRIOR_WEIGHTS) -> list[Counter]:
    """For each text, how often every marked insult or threat occurs in its clauses, and every marked slur in its worst stretch."""
    tokens = [words(t) for t in texts]
    ends = np.cumsum([len(own) for own in tokens])
    alarming = np.r_[0, np.cumsum(lexicon.alarming(stem_codes([w for own in tokens for w in own])))]
    hit = alarming[ends] > alarming[np.r_[0, ends[:-1]]] if len(texts) else []
    found = [Counter() for _ in texts]
    for text, own, any_hit in zip(texts, found, hit):
        if any_hit:
            at, places, slurs = 0, [], []
            for clause in CLAUSE_END.split(text):
                symbols = lexicon.symbols(clause.translate(FOLD).split())
                marked = machine.read(symbols)
                own.update(outcome for outcome in marked if outcome[0] != "S")
                if "S" in symbols:
                    places += [at + i for i, symbol in enumerate(symbols) if symbol == "S"]
                    slurs += [outcome for outcome in marked if outcome[0] == "S"]
                at += len(symbols)
            if slurs:
                own.update(worst_stretch(places, slurs, weights))
    return found


def learn_stems(codes: list[np.ndarray], toxic: np.ndarray) -> dict[tuple[str, int], list[int]]:
    """Stems by symbol and length: each the one that most toxic texts share that no earlier stem explains.

    ``codes`` holds the words of each text in ascending order.
    """
    text = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    flat = np.concatenate([*codes, np.empty(0, np.uint64)])
    parts, stems, tried = [np.empty((2, 0), np.int64)], [], 0
    for size in STEMS:
        # A word as short as the stem is left to the full length.
        long = (flat >> np.uint64(64 - 8 * size)) & np.uint64(255) != 0 if size < 8 else np.ones(len(flat), bool)
        value, place = cut(flat[long], size), text[long]
        # Equal stems of a text are neighbours.
        first = np.flatnonzero(np.r_[len(value) > 0, (value[1:] != value[:-1]) | (place[1:] != place[:-1])][: len(value)])
        times = np.diff(np.r_[first, len(value)])
        for symbol, least in LEARNED.items():
            own = place[first[times >= least]]
            values, inverse = np.unique(value[first[times >= least]], return_inverse=True)
            bad = np.bincount(inverse, toxic[own], len(values))
            clean = np.bincount(inverse, ~toxic[own], len(values))
            good = (bad >= LEAST_TEXTS) & (clean <= MOST_CLEAN * bad)
            tried += int((bad + clean >= LEAST_TEXTS).sum())
            number = np.cumsum(good) - 1 + len(stems)
            stems += [((symbol, size), int(v)) for v in values[good]]
            use = good[inverse] & toxic[own]
            parts.append(np.stack([number[inverse][use], own[use]]))
    stem, own = np.concatenate(parts, axis=1)
    share = np.clip(toxic.mean(), 0.01, 0.9) if len(toxic) else 0.5
    least = max(LEAST_TEXTS, int(np.ceil(np.log(max(tried, 1) / MOST_BY_CHANCE) / -np.log(share))))
    open_texts, chosen = toxic.copy(), {(symbol, size): [] for symbol in LEARNED for size in STEMS}
    for _ in range(MOST_STEMS if stems else 0):
        gain = np.bincount(stem, open_texts[own], len(stems))
        best = int(gain.argmax())
        if gain[best] < least:
            break
        chosen[stems[best][0]].append(stems[best][1])
        open_texts[own[stem == best]] = False
    return chosen


def outcome_matrix(found: list[Counter]) -> np.ndarray:
    """One row per text; a repeated outcome counts less each time."""
    return np.log2(1 + np.array([[own[o] for o in OUTCOMES] for own in found], float).reshape(-1, len(OUTCOMES)))


def learn_weights(x: np.ndarray, toxic: np.ndarray, steps: int = 400, pull: float = 1.0) -> np.ndarray:
    """Logistic weights of the outcomes and, last, the base; few examples leave them near the prior."""
    x, weights = np.c_[x, np.ones(len(x))], PRIOR_WEIGHTS.copy()
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + pull * np.eye(len(weights))
        change = np.linalg.solve(curve, x.T @ (toxic - chance) - pull * (weights - PRIOR_WEIGHTS))
        weights = weights + np.clip(change, -1, 1)
        if np.abs(change).max() < 1e-6:
            break
    return bounded(weights)


def bounded(weights: np.ndarray) -> np.ndarray:
    """The weights with those of outcomes that must not decide alone cut back, and decisive ones raised to do so."""
    least = ALONE - weights[-1]
    own = np.where(DECISIVE, np.maximum(weights[:-1], least + 0.7), np.minimum(weights[:-1], least))
    return np.append(own, weights[-1])


def train(sample: list[tuple[str, int]]) -> tuple[dict, np.ndarray]:
    """Learns stems and weights from labelled texts."""
    texts, toxic = [t.encode() for t, _ in sample], np.array([y > 0 for _, y in sample], bool)
    stems = learn_stems([np.sort(stem_codes(words(t))) for t in texts], toxic)
    found = outcomes(texts, Lexicon(stems), grammar())
    return stems, learn_weights(outcome_matrix(found), toxic)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
    into: str = "toxicity",
) -> DataFrame:
    """Adds ``into``, from 0 to 1, to every row; only the text enters a score.

    Learns from a bounded sample of labelled texts (see ``fitted``). Null and
    empty texts score as texts without any matched clause. Without labelled
    texts the fixed word lists and prior weights decide. A column of that name is replaced.
    """
    stems, weights = fitted(train, docs, labels, id=id, text=text, label=label, rows=TRAINING_ROWS)

    def start():
        lexicon, machine = Lexicon(stems), grammar()

        def score(texts: list[bytes]) -> dict:
            odds = outcome_matrix(outcomes(texts, lexicon, machine, weights)) @ weights[:-1] + weights[-1]
            return {"score": 1 / (1 + np.exp(-np.clip(odds, -50, 50)))}

        return score

    return docs.withColumn(into, per_text("score double", start)(text)["score"])


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with their own columns."""
    into = spare_name(docs, "toxicity")
    return score_toxicity(docs, labels, into=into, **options).where(F.col(into) < PREDICTED_FROM).drop(into)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, whether its label was held out from learning, and the prediction."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, folder, "labels"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= PREDICTED_FROM).cast("int").alias("predicted"),
    )
