"""Near duplicates by SuperMinHash against a comparison of all pairs, and the signatures' estimates."""

import random

import numpy as np
import pytest

from fundrisk.llm import super_minhash
from fundrisk.llm.text import mix


def test_signatures_estimate_similarity():
    shared, own = mix(np.arange(1, 401, dtype=np.uint64)), mix(np.arange(1000, 1100, dtype=np.uint64))
    sets = [np.concatenate([shared, own[:50]]), np.concatenate([shared, own[50:]]), own[:3], own[:0]]
    row = np.repeat(np.arange(4), [len(s) for s in sets])
    one, two, few, none = super_minhash.signatures(np.concatenate(sets), row, 4)
    assert abs((one == two).mean() - 0.8) < 0.12
    # each of three shingles comes once at every place, so slots are shared out almost evenly
    assert not (few == none).any() and (none == none[0]).all() and few.max() >> np.uint64(48) > 20
    alone = super_minhash.signatures(sets[0], np.zeros(len(sets[0]), np.int64), 1)[0]
    assert (alone == one).all()


def test_signatures_do_not_depend_on_how_shingles_are_held(monkeypatch):
    shingles = mix(np.arange(1, 2000, dtype=np.uint64))
    row = np.sort(np.arange(len(shingles)) % 7)
    whole = super_minhash.signatures(shingles, row, 7)
    monkeypatch.setattr(super_minhash, "HELD", 130)
    assert (super_minhash.signatures(shingles, row, 7) == whole).all()


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: chains of copies with changed words, short texts, odd rows."""
    pick = random.Random(9)
    words = [f"w{k}" for k in range(500)]
    rows = []
    for k in range(60):
        body = pick.choices(words, k=pick.choice([2, 5, 30, 200]))
        for _ in range(pick.choice([1, 1, 2, 12])):
            rows.append((len(rows), " ".join(body)))
            body = list(body)
            for _ in range(pick.choice([1, 3]) if len(body) > 100 else 1):
                body[pick.randrange(len(body))] = pick.choice(words)
    pick.shuffle(rows)
    return rows + [(900, None), (901, ""), (902, " \n\t"), (903, rows[3][1].upper()), (903, rows[3][1].upper()), (None, rows[3][1]), (904, "long " * 40_000)]


@pytest.mark.parametrize(("size", "percent"), [(4, 80), (5, 90)])
def test_groups_equal_a_comparison_of_all_pairs(spark, texts, size, percent):
    sets = {}
    for key, text in texts:
        words = (text or "").lower().split()
        if key is not None:
            sets[key] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts], "doc_id long, text string, n int, bands string").repartition(4)
    rows = super_minhash.near_duplicates(docs, size=size, percent=percent).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(rows) == len(texts) and got.pop(None)[1] is None
    assert got == {key: (len(sets[key]), group[key]) for key in sets}
    assert len(set(group.values())) < len(group) - 20


def test_empty_table(spark):
    assert super_minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
