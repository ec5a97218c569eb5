"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over terms that tell toxic examples from others.
A term is a word or the beginning of one, so inflected and compounded forms meet. Examples lie in
inverted lists cut into blocks with the greatest weight of each term, and blocks that can't reach
the nearest examples found so far are skipped, so the neighbours are exact.

Every example's own vote, cast by the others, shows how far votes can be trusted: a score is the chance
of a toxic label given the vote, the weight of the telling terms and the length of the text. A text
without telling terms is looked up among the examples that have none either, by its whole content.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.text import byte_table, list_array, slices, utf8, word_fingerprints, word_spans

#: Bytes that are no part of a word: ASCII other than letters.
GAPS = byte_table(bytes(c for c in range(128) if not chr(c).isalpha()))
STEMS = (4, 5, 6)
#: So many times more frequent in toxic examples than in others must a term be.
ENRICHED = 8
BLOCK = 32


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms, and the row of each."""
    data, rows = utf8(texts)
    starts, ends, row = word_spans(data, rows, GAPS)
    found, at = [word_fingerprints(data, starts, ends, lower=True)], [row]
    for size in STEMS:
        long = ends - starts > size
        found.append(word_fingerprints(data, starts[long], starts[long] + size, lower=True) + np.uint64(size))
        at.append(row[long])
    return np.concatenate(found), np.concatenate(at)


class Terms:
    """Looks terms up in a sorted vocabulary; a table of their low bits turns most others away first."""

    def __init__(self, vocabulary: np.ndarray):
        self.known = vocabulary
        self.table = np.zeros(1 << 20, bool)
        self.table[vocabulary & np.uint64((1 << 20) - 1)] = True

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term number and count of each known term in each row."""
        found, row = terms(texts)
        maybe = np.flatnonzero(self.table[found & np.uint64((1 << 20) - 1)])
        found, row = found[maybe], row[maybe]
        place = np.minimum(np.searchsorted(self.known, found), max(0, len(self.known) - 1))
        hit = self.known[place] == found if len(self.known) else np.zeros(len(found), bool)
        pairs, counts = np.unique(row[hit] * len(self.known) + place[hit], return_counts=True)
        return pairs // max(1, len(self.known)), pairs % max(1, len(self.known)), counts


def content_hash(text: str) -> bytes:
    return blake2b(text.encode(), digest_size=16).digest()


@dataclass
class Trust:
    """Logistic regression of labels on what is known of a text, with a small penalty on large weights."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, known: np.ndarray, toxic: np.ndarray, penalty: float = 0.1, steps: int = 50) -> Trust:
        mean, spread = known.mean(0), known.std(0) + 1e-6
        rows = np.c_[np.ones(len(known)), (known - mean) / spread]
        weights = np.zeros(rows.shape[1])
        for _ in range(steps):
            chance = cls._chance(rows @ weights)
            slope = rows.T @ (toxic - chance) - penalty * weights
            bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights))
            weights += np.linalg.solve(bend, slope)
        return cls(mean, spread, weights)

    @staticmethod
    def _chance(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def chance(self, known: np.ndarray) -> float:
        return float(self._chance(self.weights[0] + (known - self.mean) / self.spread @ self.weights[1:]))


@dataclass
class Model:
    """Examples by block: their vectors and labels, and each block's greatest weight of each term.

    ``plain`` holds the labels and keys of examples without telling terms by content, ``plain_rate`` their toxic share.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray
    toxic: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray
    base_rate: float
    neighbours: int
    plain_rate: float = 0.0
    plain: dict[bytes, list[tuple[int, str]]] = field(default_factory=dict)
    trust: Trust | None = None

    def nearest(self, vector: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the nearest examples, without the example ``but``; ties go to the lower number."""
        bound = self.bounds @ vector
        ids, near = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or (len(near) == self.neighbours and bound[block] < near[-1]):
                break
            first = block * BLOCK
            cosine = self.vectors[first : first + BLOCK] @ vector
            if first <= but < first + BLOCK:
                cosine[but - first] = 0
            ids, near = np.append(ids, np.arange(first, first + len(cosine))), np.append(near, cosine)
            best = np.lexsort((ids, -near))[: self.neighbours]
            ids, near = ids[best], near[best]
        return ids[near > 0], near[near > 0]

    def known(self, vector: np.ndarray, size: int, but: int = -1) -> tuple[np.ndarray, float, np.ndarray]:
        """What a score rests on, the vote in it, and the neighbours that cast it.

        The vote is the neighbours' toxic share, weighted by closeness, with half a vote for the base rate.
        """
        weight = np.linalg.norm(vector)
        ids, near = self.nearest(vector / weight, but)
        votes = near**2
        vote = float((votes @ self.toxic[ids] + 0.5 * self.base_rate) / (votes.sum() + 0.5))
        odds = np.log((vote + 1e-3) / (1 - vote + 1e-3))
        return np.array([odds, np.log1p(weight), np.log1p(size)]), vote, ids

    def score(self, vector: np.ndarray, size: int) -> tuple[float, list[str]]:
        """The score of a text of ``size`` characters with telling terms, and the keys of its nearest examples."""
        known, vote, ids = self.known(vector, size)
        return vote if self.trust is None else self.trust.chance(known), [str(key) for key in self.keys[ids[:3]]]

    def score_plain(self, text: str) -> tuple[float, list[str]]:
        """The same for a text without telling terms: only examples with the same content vote."""
        same = self.plain.get(content_hash(text), []) if self.plain else []
        return (sum(toxic for toxic, _ in same) + 0.5 * self.plain_rate) / (len(same) + 0.5), [key for _, key in same[:3]]


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found, row = terms(batch["text"])
        order = np.lexsort((found, row))
        found, row = found[order], row[order]
        new = np.append(True, (found[1:] != found[:-1]) | (row[1:] != row[:-1]))[: len(found)]
        lists = list_array(found[new].view(np.int64), np.bincount(row[new], minlength=batch.num_rows), pa.int64())
        yield pa.RecordBatch.from_arrays([batch["toxic"], lists], ["toxic", "terms"])


def learn(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 20_000,
    neighbours: int = 15,
) -> Model:
    """Learn from the labelled documents, ``max_examples`` of them at most, chosen by a hash of the key.

    All terms are kept that are much more frequent in toxic examples and pass a chi-squared test. Term weights use counts over all
    of ``docs``. Null labels and keys are left out; a key labelled both ways counts as toxic.
    Without examples of both kinds every score is the base rate (0 without any).
    """
    marks = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("toxic"))
    chosen = marks.orderBy(F.xxhash64("key"), "key").limit(max_examples)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    examples = texts.join(F.broadcast(chosen), "key").select("key", "toxic", "text")  # bounded by max_examples
    sample = examples.select("toxic", "text").mapInArrow(_distinct_terms, "toxic int, terms array<long>")
    sizes = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    rate = bad / max(1, bad + good)
    by_term = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    skew = (a * good - b * bad) * (a * good - b * bad) * (bad + good) / (F.lit(float(max(1, bad * good))) * (a + b) * (F.lit(bad + good + 1.0) - a - b))
    picked = by_term.where("a + b >= 4").where(a * good > ENRICHED * b * bad).withColumn("skew", skew).where("skew >= 30").select("term").collect()  # terms of the bounded examples
    vocabulary = np.sort(np.array([r.term for r in picked], np.int64).view(np.uint64))

    def found_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Terms(vocabulary)
        total, rows = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in slices(batches, "text"):
            _, term, _ = known.counts(batch["text"])
            total += np.bincount(term, minlength=len(total))
            rows += batch.num_rows
        total[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counted = texts.select("text").mapInArrow(found_terms, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    spread = np.zeros(len(vocabulary) + 1)
    for term, n in counted:
        spread[term] = n
    idf = np.log((spread[-1] + 1) / (spread[:-1] + 1)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Terms(vocabulary)
        for batch in slices(batches, "text"):
            row, term, count = known.counts(batch["text"])
            per_row = np.bincount(row, minlength=batch.num_rows)
            lists = [list_array(x, per_row, pa.int64()) for x in (term, count)]
            content = pa.array([content_hash(text) for text in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["toxic"], *lists, pc.utf8_length(batch["text"]), content], ["key", "toxic", "terms", "counts", "size", "content"]
            )

    kind = texts.schema["key"].dataType.simpleString()
    found = examples.mapInArrow(vectors, f"key {kind}, toxic int, terms array<long>, counts array<long>, size int, content binary").collect()
    found.sort(key=lambda r: (r.toxic, r.terms, str(r.key)))  # like examples share blocks, which makes their bounds tight
    plain = defaultdict(list)
    for r in found:
        if not r.terms:
            plain[bytes(r.content)].append((r.toxic, str(r.key)))
    plain_labels = [toxic for same in plain.values() for toxic, _ in same]
    rows = [r for r in found if r.terms]
    matrix = np.zeros((-(-len(rows) // BLOCK) * BLOCK, len(vocabulary)), np.float32)
    weights = np.ones(len(rows))
    for k, r in enumerate(rows):
        matrix[k, r.terms] = (1 + np.log(r.counts)) * idf[r.terms]
        weights[k] = np.linalg.norm(matrix[k])
        matrix[k] /= weights[k]
    toxic = np.zeros(len(matrix))
    toxic[: len(rows)] = [r.toxic for r in rows]
    bounds = matrix.reshape(-1, BLOCK, len(vocabulary)).max(1) if len(matrix) else matrix
    keys = np.array([r.key for r in rows] + [None] * (len(matrix) - len(rows)), object)
    model = Model(vocabulary, idf, matrix, toxic, keys, bounds, rate, neighbours, sum(plain_labels) / max(1, len(plain_labels)), dict(plain))
    if len({r.toxic for r in rows}) == 2:
        known = np.array([model.known(matrix[k] * weights[k], r.size, but=k)[0] for k, r in enumerate(rows)])
        model.trust = Trust.fit(known, toxic[: len(rows)])
    return model


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``evidence``, the keys of the three nearest examples.

    Every row and column is kept, but input columns of these two names are replaced. Texts with none of the
    telling terms, null and empty ones too, get the toxic share of such examples, or of those with the same content.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Terms(model.vocabulary)
        for batch in slices(batches, text):
            texts = pc.fill_null(batch[text].cast(pa.string()), "")
            row, term, count = known.counts(texts)
            scores, evidence = np.zeros(batch.num_rows), [[]] * batch.num_rows
            for at in np.setdiff1d(np.arange(batch.num_rows), row):
                scores[at], evidence[at] = model.score_plain(texts[int(at)].as_py())
            cuts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else []
            for first, last in zip(cuts, [*cuts[1:], len(row)]):
                vector = np.zeros(len(model.vocabulary), np.float32)
                at = term[first:last]
                vector[at] = (1 + np.log(count[first:last])) * model.idf[at]
                scores[row[first]], evidence[row[first]] = model.score(vector, len(texts[int(row[first])].as_py()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(evidence, pa.list_(pa.string()))], [*batch.schema.names, "toxicity", "evidence"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name not in ("toxicity", "evidence"))
    rows = docs.drop("toxicity", "evidence")
    return rows.mapInArrow(scored, f"{columns}, toxicity double, evidence array<string>")
