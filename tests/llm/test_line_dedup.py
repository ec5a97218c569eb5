"""Deletion of repeated lines against a brute-force version; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

from fundrisk.llm import line_dedup

SPACES = " \t\v\f\r"


def without_later_copies(texts: dict[int, str], min_chars: int = 50, min_lines: int = 4) -> dict[int, str]:
    places = defaultdict(list)
    for key, text in sorted(texts.items()):
        lines = [(at, line.strip(SPACES)) for at, line in enumerate(text.split("\n")) if line.strip(SPACES)]
        for size in range(1, min_lines + 1):
            for first in range(len(lines) - size + 1):
                run = lines[first : first + size]
                if size == min_lines or sum(len(line) for _, line in run) >= min_chars:
                    places[tuple(line for _, line in run)].append([(key, at) for at, _ in run])
    gone = {place for copies in places.values() for copy in copies[1:] for place in copy}
    return {key: "\n".join(line for at, line in enumerate(text.split("\n")) if (key, at) not in gone) for key, text in texts.items()}


def test_equals_brute_force_with_white_space_overlaps_and_repeated_rows(spark):
    pick = random.Random(11)
    stock = ["", "a", "b", "é" * 20, "c" * 30, "d" * 60, "only a few words here"]
    texts = {
        key: "\n".join(pick.choice(["", "\t", " "]) + pick.choice([*stock, f"own {key} {pick.random()}"]) + pick.choice(["", "\r", " \t"]) for _ in range(pick.randint(0, 14)))
        for key in range(60)
    }
    texts[60] = "\n".join(["a"] * 9)
    rows = [(key, text, "clash", 7) for key, text in texts.items() for _ in range(5 if key % 10 == 0 else 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _removed string, n_removed_lines int")
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "_removed", "n_removed_lines"]
    found = got.collect()
    want = without_later_copies(texts)
    assert len(found) == len(rows)
    assert [(r.doc_id, r.text) for r in found if r.text != want[r.doc_id]] == []
    assert sum(want[key] != texts[key] for key in texts) > 20


def test_repeated_rows_cost_no_more_lines(spark):
    text = "\n".join(f"line {k} of a document that stands in the table many times" for k in range(6))
    docs = spark.createDataFrame([(1, text)] * 100 + [(2, text)], "doc_id long, text string")
    removed = {r.doc: r.removed for r in line_dedup.removed_lines(docs).collect()}
    assert removed == {2: [0, 1, 2, 3, 4, 5]}
