"""Toxicity scores from a subsequence string kernel with Nyström landmarks.

Insults are inflected, stretched and broken up by inserted characters, so word
lists miss them.  The kernel compares two words by the short subsequences they
share, with less weight for those that skip characters: `idiot`, `idi.ot` and
`idiiot` stay close.  A support vector machine in the space that the landmarks
span separates insults from other words.  Since its decision is linear in the
subsequences, the trained machine is one table of weights, and scoring a word
costs the same for any number of landmarks.

Labels belong to whole texts.  A text is toxic if one of its words is: each
round of training takes the most suspicious word of every toxic text as an
insult and all words of the other texts as harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.sources.tables import read_table

#: Subsequence lengths with the span that their characters may stretch over.
SPANS = {3: 5, 4: 6}
DECAY = 0.6
TABLE_BITS = 20
PREDICT_AT = 0.3
#: Labelled texts of each class that the machine is fitted on.
MAX_LABELLED = 2500
LANDMARKS = 400
#: Words whose subsequences are held at a time, some two kilobytes for each.
BLOCK = 1000
#: The weight of all margin errors against the size of the weights.
MARGIN_COST = 5000
#: One clean text wrongly taken for toxic counts as much as so many missed ones.
FALSE_ALARM = 3
_EDGES = ".,;:!?|\"'()[]{}<>*#$%&-_"
_LETTERS_APART = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")


def words_of(text: str | None) -> set[str]:
    """The distinct words in lower case without outer punctuation.

    Letters that stand alone in a row are also taken as one word.
    """
    if not text:
        return set()
    text = text.lower()
    words = {w.strip(_EDGES) for w in set(text.split())}
    words.update(run.replace(" ", "") for run in _LETTERS_APART.findall(text))
    words.discard("")
    return words


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All gapped subsequences of the words: word number, table cell and weight.

    Words are framed by marks, so a subsequence can be tied to a start or an
    end.  The weights of a word have unit length.
    """
    framed = "".join([f"\x02{w}\x03" for w in words])
    chars = np.frombuffer(framed.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    rows, cells, weights = [], [], []
    for size, span in SPANS.items():
        for inner in combinations(range(1, span), size - 1):
            last = inner[-1]
            if len(chars) <= last:
                continue
            n = len(chars) - last
            same = owner[:n] == owner[last:]
            code = chars[:n] + np.uint64(size)
            for step in inner:
                code = (code * np.uint64(0x9E3779B97F4A7C15)) ^ chars[step:step + n]
            code = (code * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - TABLE_BITS)
            rows.append(owner[:n][same])
            cells.append(code[same].astype(np.int64))
            weights.append(np.full(int(same.sum()), DECAY ** (last - size + 1)))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    row, cell, weight = map(np.concatenate, (rows, cells, weights))
    norm = np.sqrt(np.bincount(row, weight ** 2, len(words)))
    return row, cell, weight / norm[row]


@dataclass
class ToxicityModel:
    """The weights of the subsequences and the curve from decisions to scores."""
    table: np.ndarray
    slope: float
    middle: float

    def decisions(self, words: list[str]) -> np.ndarray:
        out = np.zeros(len(words))
        for at in range(0, len(words), BLOCK):
            part = words[at:at + BLOCK]
            row, cell, weight = subsequences(part)
            out[at:at + BLOCK] = np.bincount(row, weight * self.table[cell], len(part))
        return out

    def score(self, decision: float) -> float:
        """0 to 1; `middle` maps to the score from which a text counts as toxic."""
        odds = PREDICT_AT / (1 - PREDICT_AT) * np.exp(np.clip(self.slope * (decision - self.middle), -30, 30))
        return float(odds / (1 + odds))


def _machine(positive: list[str], negative: list[str], landmarks: list[str], rounds: int = 12) -> np.ndarray:
    """Fit the support vector machine on landmark features; return its table of subsequence weights.

    Squared hinge loss, balanced classes, solved by Newton steps over the
    rows that still lie inside the margin.
    """
    size = 1 << TABLE_BITS

    def kernel(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(landmarks)))
        for first in range(0, len(words), BLOCK):
            part = words[first:first + BLOCK]
            row, cell, weight = subsequences(part)
            used = slot[cell] >= 0
            order = np.argsort(row[used], kind="stable")
            row, at, weight = row[used][order], slot[cell[used]][order], weight[used][order].astype(np.float32)
            ends = np.searchsorted(row, np.arange(len(part) + 1))
            for i in range(len(part)):
                a, b = ends[i], ends[i + 1]
                if b > a:
                    out[first + i] = weight[a:b] @ dense[at[a:b]]
        return out

    row, cell, weight = subsequences(landmarks)
    cells, at = np.unique(cell, return_inverse=True)
    slot = np.full(size, -1, np.int32)
    slot[cells] = np.arange(len(cells))
    dense = np.zeros((len(cells), len(landmarks)), np.float32)
    np.add.at(dense, (at, row), weight)
    values, vectors = np.linalg.eigh((dense.T @ dense).astype(float))
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    x = np.ones((len(positive) + len(negative), whiten.shape[1] + 1))
    x[:, :-1] = kernel([*positive, *negative]) @ whiten
    y = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    cost = np.repeat([1 / len(positive), 3 / len(negative)], [len(positive), len(negative)]) * MARGIN_COST
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = y * (x @ w) < 1
        xs, cs = x[inside], cost[inside]
        new = np.linalg.solve((xs * cs[:, None]).T @ xs + np.eye(len(w)), xs.T @ (cs * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    table = np.zeros(size)
    weights = whiten @ w[:-1]
    for at in range(0, len(cells), BLOCK):
        table[cells[at:at + BLOCK]] = dense[at:at + BLOCK] @ weights
    return table


def fit(texts: Iterable[tuple[Iterable[str], int]], landmarks: int = LANDMARKS, rounds: int = 4) -> ToxicityModel:
    """Train on (distinct words, label) of labelled texts.

    Without texts of both labels no word can be told apart, and every score
    is 0.
    """
    number: dict[str, int] = {}
    groups: dict[int, list[np.ndarray]] = {1: [], 0: []}
    for words, label in texts:
        groups.setdefault(label, []).append(np.array([number.setdefault(w, len(number)) for w in words], np.int32))
    if not groups[1] or not groups[0]:
        return ToxicityModel(np.zeros(1 << TABLE_BITS), 1.0, 30.0)
    # From here on a text is the sorted numbers of its words, which are counted in alphabetical order.
    vocabulary = sorted(number)
    place = np.empty(len(number), np.int32)
    place[[number[w] for w in vocabulary]] = np.arange(len(number))
    del number
    toxic, clean = ([np.sort(place[words]) for words in groups.pop(label)] for label in (1, 0))
    in_toxic, in_clean = (np.bincount(np.concatenate(group), minlength=len(vocabulary)) for group in (toxic, clean))
    suspects = [words[in_clean[words] == 0] for words in toxic]
    unknown, known = np.flatnonzero(in_clean == 0), np.flatnonzero(in_clean)
    names, harmless = ([vocabulary[i] for i in found] for found in (unknown, known))
    # A word that many toxic texts and no other text hold is suspicious in itself.
    spread = 0.5 * np.log(in_toxic[unknown])

    def shares(counts: np.ndarray) -> np.ndarray:
        """How often each subsequence occurs, as a share of all."""
        words, found = np.flatnonzero(counts), np.ones(1 << TABLE_BITS)
        for at in range(0, len(words), BLOCK):
            part = words[at:at + BLOCK]
            row, cell, _ = subsequences([vocabulary[i] for i in part])
            np.add.at(found, cell, counts[part][row])
        return found / found.sum()

    model = ToxicityModel(np.log(shares(in_toxic) / shares(in_clean)).clip(0), 1.0, 0.0)
    decisions = np.zeros(len(vocabulary))
    rng = np.random.default_rng(7)
    for _ in range(rounds):
        decisions[unknown] = model.decisions(names) + spread
        insults = [vocabulary[i] for i in sorted({words[decisions[words].argmax()] for words in suspects if len(words)})]
        if not insults:
            break
        hardest = [harmless[i] for i in np.argsort(-model.decisions(harmless), kind="stable")[:3000]]
        others = [harmless[i] for i in rng.permutation(len(harmless))[:5000]]
        half = landmarks // 2
        marks = [*(insults[i] for i in rng.permutation(len(insults))[:half]), *hardest[:half]]
        model.table = _machine(insults, [*hardest, *others], sorted(set(marks)))
    decisions[unknown], decisions[known] = model.decisions(names), model.decisions(harmless)
    tops = [[decisions[words].max() if len(words) else -1.0 for words in group] for group in (toxic, clean)]
    hits, alarms = (np.sort(group) for group in tops)
    limits = np.unique(np.concatenate(tops))
    limits = (limits[1:] + limits[:-1]) / 2 if len(limits) > 1 else limits
    found, false = (1 - np.searchsorted(group, limits) / len(group) for group in (hits, alarms))
    gain = found - FALSE_ALARM * false
    best = limits[gain >= gain.max() - 1e-9]
    model.middle = float(best[len(best) // 2])
    model.slope = 4.0
    model.table = model.table.astype(np.float32)
    return model


def labelled_words(docs: DataFrame, labels: DataFrame, per_class: int = MAX_LABELLED) -> Iterator[tuple[set[str], int]]:
    """The distinct words of at most `per_class` labelled texts of each class.

    `labels` holds `doc_id` and `toxic`; a document with differing labels is
    left out.  The sample is the same in every run.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(per_class).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(per_class)).select("doc_id", "toxic")
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("toxic", F.array_distinct(F.split(F.lower("text"), r"\s+")).alias("words")))
    return ((words_of(" ".join(r.words or [])), r.toxic) for r in found.toLocalIterator())


def score_texts(docs: DataFrame, model: ToxicityModel, carry: list[str]) -> DataFrame:
    """The columns `carry` with `score`, from the whole `text` alone.

    A null or empty text has no words and the lowest score.
    """
    schema = docs.select(*carry).schema.add("score", "double")
    arrow_names = [*carry, "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            scores: list[float] = []
            texts = batch.column(batch.num_columns - 1)
            for at in range(0, len(texts), 500):
                split = [words_of(t.as_py()) for t in texts[at:at + 500]]
                new = list({w for words in split for w in words if w not in known})
                if len(known) + len(new) > 1_500_000:
                    known.clear()
                    new = list({w for words in split for w in words})
                known.update(zip(new, model.decisions(new).tolist()))
                scores += [model.score(max(map(known.__getitem__, words), default=-30.0)) for words in split]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(batch.num_columns - 1)), pa.array(scores, pa.float64())], arrow_names)

    return docs.select(*carry, F.col("text").cast("string").alias("_text")).mapInArrow(run, schema)


def train(spark: SparkSession, tables_dir: str, rows=None) -> ToxicityModel:
    """Fit a model on the labelled documents of a folder, on those that satisfy `rows` if given."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return fit(labelled_words(docs, labels if rows is None else labels.where(rows)))


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out fold."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(spark, tables_dir, ~held_out)
    scored = score_texts(read_table(spark, tables_dir, "documents"), model, ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"))
