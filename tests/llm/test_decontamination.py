"""The search for benchmark items against scores computed term by term; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundrisk.llm import decontamination


def words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", (text or "").lower())


def holds(part: str, passage: list[str]) -> float:
    own = words(part)
    size = min(5, len(own))
    there = {tuple(passage[k : k + size]) for k in range(len(passage) - size + 1)}
    grams = [tuple(own[k : k + size]) for k in range(len(own) - size + 1)]
    return sum(g in there for g in grams) / len(grams)


def expected(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    """All (document, item) pairs, from every passage and every item."""
    counts = [Counter(words(text)) for _, text in items]
    sizes = [sum(c.values()) for c in counts]
    spread, mean, stride = Counter(t for c in counts for t in c), sum(sizes) / len(items), max(sizes)

    def weight(term: str, k: int) -> float:
        idf = math.log(1 + (len(items) - spread[term] + 0.5) / (spread[term] + 0.5))
        return idf * counts[k][term] * 2.2 / (counts[k][term] + 1.2 * (0.25 + 0.75 * sizes[k] / mean))

    found = set()
    for doc, text in docs:
        all_words = words(text)
        for first in range(0, len(all_words), stride):
            passage = all_words[first : first + 2 * stride]
            for k, (key, item) in enumerate(items):
                score = sum(weight(t, k) for t in counts[k] if t in set(passage))
                enough = 0.6 * sum(weight(t, k) for t in counts[k])
                if score >= enough and min(holds(p, passage) for p in decontamination.question_and_answer(item) if words(p)) >= 0.8:
                    found.add((doc, key))
    return found


@pytest.mark.parametrize("kind, budget", [("int", 1 << 24), ("string", 1 << 24), ("long", 2_500)])
def test_items_found_are_those_of_a_full_search(spark, monkeypatch, kind, budget):
    pick = random.Random(8)
    vocabulary = [f"w{k}" for k in range(90)]
    texts = [" ".join(pick.choices(vocabulary, k=pick.choice([1, 4, 12, 30]))) + f"? {pick.choice(vocabulary)} {k}." for k in range(100)]
    texts += [texts[0], "w1"]  # one text under two keys, and a single word
    items = [(str(k) if kind == "string" else k, text) for k, text in enumerate(texts)]
    docs = [(900, None), (901, ""), (902, "?!"), (903, "w5 " * 3000)]
    for k in range(60):
        body = pick.choices(vocabulary, k=pick.choice([0, 20, 300]))
        for text in pick.sample(texts, k % 3):
            copy = text.upper().split(" ")
            if k % 4 == 0:
                copy[pick.randrange(len(copy))] = "changed"
            at = pick.randint(0, len(body))
            body[at:at] = copy
        docs.append((k, " ".join(body)))
    monkeypatch.setattr(decontamination, "INDEX_BYTES", budget)
    benchmark = spark.createDataFrame([*items, (None, "w1 w2"), (items[0][0], None), (items[0][0], " ?")], f"item_id {kind}, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame([*docs, docs[-1]], "doc_id int, text string"), benchmark)
    got = [(r.doc, r.item) for r in found.collect()]
    assert len(got) == len(set(got)) > 40 and dict(found.dtypes)["item"] == benchmark.dtypes[0][1]
    if budget > 2_500:  # several indexes weigh terms by their own items
        assert set(got) == expected(docs, items)


def test_only_blocks_that_can_reach_a_threshold_are_left_out():
    pick = np.random.default_rng(1)
    texts = [" ".join(f"t{t}" for t in pick.zipf(1.4, 25) % 500) for _ in range(400)]
    index = decontamination.build_index(pa.array(range(400)), texts, 0.5, 5)
    dense = np.zeros((len(index.terms), 400))
    dense[index.text_terms, np.repeat(np.arange(400), np.diff(index.texts))] = index.text_weights
    for _ in range(50):
        found = np.unique(pick.integers(0, len(index.terms), pick.integers(1, 200)))
        items, scores = decontamination.matches(index, found)
        full = dense[found].sum(0)
        assert list(items) == list(np.flatnonzero(full >= index.enough * 0.9999)) and np.allclose(scores, full[items])
