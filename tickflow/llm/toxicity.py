"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents are labelled, so token labels are derived first: in a toxic
document, a token is labelled toxic if its word or its beginning occurs in many
sentences of toxic training documents and in next to none of clean ones. The
field then learns from labelled sentences which words, beginnings and endings
mark toxic tokens and how labels follow each other.

For scoring, forward-backward gives each token's marginal probability. A
logistic curve, fitted on whole training documents, turns a document's
marginals into its score. Tokens that are more likely toxic than not form the
offending spans.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on at most, half of each label.
TRAINING_DOCUMENTS = 5000
#: Training documents that the document curve is fitted on, about.
CURVE_DOCUMENTS = 1500
#: Words of which a task keeps the feature weights at hand.
CACHE_WORDS = 400_000
#: Sentences of toxic documents that must share a word or beginning before it labels tokens, and how many times those of clean ones they must be.
LEAST_SENTENCES, LEAST_RATIO = 12, 25

_TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]")
_ENDS = frozenset(".!?\n")
SCORE_TYPE = "score double, spans array<struct<start:int,end:int>>"


def features(word: str) -> tuple[str, ...]:
    """What the model sees of a token: the word, its first three to five letters and its last three."""
    return (word, f"^{word[:3]}", f"^{word[:4]}", f"^{word[:5]}", f"{word[-3:]}$")


@dataclass
class ToxicityModel:
    """Weights of the toxic label against the clean one, moves between labels, and the curve of the document score."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def emission(self, word: str) -> float:
        weight = self.weights.get
        whole, three, four, five, end = features(word)
        return self.bias + weight(whole, 0.0) + weight(three, 0.0) + weight(four, 0.0) + weight(five, 0.0) + weight(end, 0.0)


def chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of non-empty chains in a flat array, longest first, and how many reach each step."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    starts, lengths = starts[order], lengths[order]
    reach = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    return starts, lengths, reach


def marginals(emissions: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of the toxic label, and the forward log odds.

    With two labels, a message is one number: the log odds of toxic against clean.
    ``moves[i, j]`` is the score of label j after label i. All chains advance
    together, one step at a time.
    """
    ahead, back = np.array(emissions, np.float64), np.zeros(len(emissions))
    starts, lengths, reach = chains(lengths)
    (clean, to_toxic), (to_clean, toxic) = np.exp(moves)
    for t in range(1, len(reach)):
        at = starts[:reach[t]] + t
        odds = np.exp(np.minimum(ahead[at - 1], 500))
        ahead[at] += np.log((to_toxic + toxic * odds) / (clean + to_clean * odds))
    for t in range(len(reach) - 1, 0, -1):
        at = starts[:reach[t]] + t
        odds = np.exp(np.minimum(back[at] + emissions[at], 500))
        back[at - 1] = np.log((to_clean + toxic * odds) / (clean + to_toxic * odds))
    return 1 / (1 + np.exp(-np.clip(ahead + back, -500, 500))), ahead


def _lower(text: str | None) -> str:
    """The text in lower case with every character in its place: one whose lower case is longer stays as it is."""
    lower = (text or "").lower()
    return lower if len(lower) == len(text or "") else "".join(x if len(x := c.lower()) == 1 else c for c in text)


def _sentences(text: str | None, known: dict[str, str]) -> list[list[str]]:
    """The words of each sentence; equal words of all texts are one object in ``known``, so that a token costs a reference only."""
    found, words = [], []
    for token in _TOKEN.findall(_lower(text)):
        if token in _ENDS:
            found.append(words)
            words = []
        else:
            words.append(known.setdefault(token, token))
    return [s for s in [*found, words] if s]


def _fit_field(sentences: list[list[str]], labels: list[list[int]], turns: int = 30) -> ToxicityModel:
    """The field's weights by gradient steps on the conditional likelihood, with per-weight step sizes."""
    lengths = np.array([len(s) for s in sentences], np.int64)
    truth = np.array([y for ys in labels for y in ys], np.float64)
    seen = Counter(f for s in sentences for w in set(s) for f in features(w))
    index = {f: k for k, f in enumerate(f for f, n in seen.items() if n > 1)}
    none = len(index)
    used = np.array([[index.get(f, none) for f in features(w)] for s in sentences for w in s], np.int64).reshape(-1, 5)
    weights, bias, moves = np.zeros(none + 1), -2.0, np.zeros((2, 2))
    steps, bias_step, move_steps = np.full(none + 1, 1e-6), 1e-6, np.full((2, 2), 1e-6)
    inner = np.ones(len(truth), bool)
    inner[np.cumsum(lengths) - lengths] = False  # tokens with one before them
    after = np.flatnonzero(inner)
    observed = np.zeros((2, 2))
    np.add.at(observed, (truth[after - 1].astype(int), truth[after].astype(int)), 1)
    for _ in range(turns):
        emissions = weights[used].sum(axis=1) + bias
        toxic, ahead = marginals(emissions, lengths, moves)
        # Joint marginals of neighbours: forward odds of the first, and the second's marginal given the first.
        prior = ahead[after - 1]
        rest = np.log(np.maximum(toxic[after], 1e-300)) - np.log(np.maximum(1 - toxic[after], 1e-300))
        rest -= np.logaddexp(moves[0, 1], moves[1, 1] + prior) - np.logaddexp(moves[0, 0], moves[1, 0] + prior)
        joint = np.stack([moves[0, 0] + 0 * prior, moves[0, 1] + rest, moves[1, 0] + prior, moves[1, 1] + prior + rest], axis=1)
        joint = np.exp(joint - joint.max(axis=1, keepdims=True))
        expected = (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0).reshape(2, 2)
        slack = truth - toxic
        pull = np.bincount(used.ravel(), np.repeat(slack, 5), none + 1) - 0.05 * weights
        pull[none] = 0
        steps += pull**2
        weights += 0.5 * pull / np.sqrt(steps)
        bias_step += slack.sum() ** 2
        bias += 0.5 * slack.sum() / np.sqrt(bias_step)
        move_pull = observed - expected - 0.05 * moves
        move_steps += move_pull**2
        moves = moves + 0.2 * move_pull / np.sqrt(move_steps)
    return ToxicityModel({f: float(weights[k]) for f, k in index.items() if abs(weights[k]) > 1e-3}, float(bias), moves)


def _evidence(toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A document's log of expected toxic tokens; likely ones count, many unlikely ones together hardly do."""
    ends = np.concatenate([[0], np.cumsum(toxic**2)])
    at = np.concatenate([[0], np.cumsum(lengths)])
    return np.log(np.maximum(ends[at[1:]] - ends[at[:-1]], 0) + 1e-3)


def fit_toxicity(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """A model from documents and their labels (0 or 1)."""
    known: dict[str, str] = {}
    documents = [_sentences(t, known) for t in texts]
    # Sentences that documents share count once, else every word of a much copied toxic document would look telling.
    distinct: list[set[str]] = [set(), set()]
    for sentences, label in zip(documents, toxic, strict=True):
        distinct[label].update(" ".join(s) for s in sentences)
    # Each word's features are spelled out once; sentences seldom repeat a beginning, so counting words is near enough.
    clean, bad = Counter(), Counter()
    for found, count in zip(distinct, (clean, bad), strict=True):
        for word, n in Counter(w for s in found for w in set(s.split())).items():
            for f in features(word)[:4]:
                count[f] += n
    scale = max(1, len(distinct[1])) / max(1, len(distinct[0]))
    least = min(LEAST_SENTENCES, max(2, len(distinct[1]) // 50))  # a small sample repeats its words less often
    telling = {f for f, n in bad.items() if n >= least and n >= LEAST_RATIO * scale * clean[f]}
    marks = {w: int(not telling.isdisjoint(features(w)[:4])) for w in {w for s in distinct[1] for w in s.split()}}
    labelled = [(s, [marks[w] if label else 0 for w in s]) for d, label in zip(documents, toxic, strict=True) for s in d]
    marked = [x for x in labelled if any(x[1])]
    plain = [x for x in labelled if not any(x[1])]
    plain = plain[:: max(1, len(plain) // (2 * len(marked) + 2000))]
    used = marked + plain
    model = _fit_field([s for s, _ in used], [y for _, y in used]) if used else ToxicityModel({}, -2.0, np.zeros((2, 2)))
    # The document curve, by Newton's method.
    documents, toxic = documents[:: max(1, len(documents) // CURVE_DOCUMENTS)], toxic[:: max(1, len(documents) // CURVE_DOCUMENTS)]
    cache: dict[str, float] = {}
    evidence = np.concatenate([_judge([[w for s in d for w in [*s, "."]] for d in documents[a:a + 500]], model, cache)[0] for a in range(0, len(documents), 500)]) if documents else np.empty(0)
    x, y, w = np.stack([evidence, np.ones(len(evidence))], axis=1), np.array(toxic, np.float64), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * w)
    model.slope, model.shift = (float(w[0]), float(w[1])) if w[0] > 0 else (1.0, -float(np.log(2)))
    return model


def _emissions(tokens: list[str], model: ToxicityModel, cache: dict) -> np.ndarray:
    """Emission of each token; not a number where a sentence ends."""
    try:
        return np.fromiter(map(cache.__getitem__, tokens), np.float64, len(tokens))
    except KeyError:
        if len(cache) > CACHE_WORDS:
            cache.clear()
        for w in set(tokens):
            if w not in cache:
                cache[w] = np.nan if w in _ENDS else model.emission(w)
        return np.fromiter(map(cache.__getitem__, tokens), np.float64, len(tokens))


def _marked(emissions: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Marginals of a token row in which sentence ends are not a number; these get 0."""
    stop = np.isnan(emissions)
    lengths = np.diff(np.concatenate([[-1], np.flatnonzero(stop), [len(emissions)]])) - 1
    result = np.zeros(len(emissions))
    result[~stop] = marginals(emissions[~stop], lengths, model.moves)[0]
    return result


def _judge(tokens: list[list[str]], model: ToxicityModel, cache: dict) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of each document and the marginals of all their tokens."""
    toxic = _marked(np.concatenate([_emissions(t, model, cache) for t in tokens]), model)
    return _evidence(toxic, np.array([len(t) for t in tokens], np.int64)), toxic


def score_texts(texts: list[str | None], model: ToxicityModel, cache: dict) -> tuple[np.ndarray, list[list[dict]]]:
    """Scores and offending spans (code points, end exclusive) of several texts."""
    tokens = [[*_TOKEN.findall(_lower(text)), "\n"] for text in texts]
    evidence, toxic = _judge(tokens, model, cache)
    score = 1 / (1 + np.exp(-np.clip(model.slope * evidence + model.shift, -30, 30)))
    spans, end = [], 0
    for text, n in zip(texts, map(len, tokens), strict=True):
        hits = np.flatnonzero(toxic[end:end + n] >= 0.5)
        end += n
        if not len(hits):
            spans.append([])
            continue
        places = [m.span() for m in _TOKEN.finditer(_lower(text))]
        merged: list[dict] = []
        for k in hits.tolist():
            if merged and merged[-1]["k"] == k - 1:
                merged[-1] |= {"k": k, "end": places[k][1]}
            else:
                merged.append({"k": k, "start": places[k][0], "end": places[k][1]})
        spans.append([{"start": m["start"], "end": m["end"]} for m in merged])
    return score, spans


def training_sample(docs: DataFrame, labels: DataFrame, held_out: Column, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Up to ``limit`` labelled documents (doc_id, text, toxic) outside ``held_out``, half of each label, the same in every run."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = None
    for label in (0, 1):
        part = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most `limit` short rows, so the texts can stay where they are.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_sample(sample: DataFrame) -> ToxicityModel:
    """The model of a bounded sample (doc_id, text, toxic). One task fits it, so that no text passes through the driver."""
    def fit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "toxic": []}), *(p[["text", "toxic"]] for p in parts)])
        yield pd.DataFrame({"model": [pickle.dumps(fit_toxicity(rows["text"].tolist(), rows["toxic"].astype(int).tolist()))]})

    fitted = sample.repartition(1).sortWithinPartitions("doc_id", "text").mapInPandas(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit_toxicity([], [])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column ``into``: ``score`` (0 to 1, higher: more likely toxic) and ``spans`` (start and end of offending passages).

    Only the text is looked at. Null and empty texts get the score of a text
    without evidence and no spans. All rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most some features of each training word

    @F.pandas_udf(SCORE_TYPE)
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache: dict[str, float] = {}
        for texts in parts:
            scores, spans = [], []
            for a in range(0, len(texts), 500):
                s, p = score_texts(texts.iloc[a:a + 500].tolist(), shared.value, cache)
                scores.append(s)
                spans += p
            yield pd.DataFrame({"score": np.concatenate(scores) if scores else np.empty(0), "spans": spans})

    return docs.withColumn(into, score(F.col(text_col)))
