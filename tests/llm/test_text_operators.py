"""Training-data operators against brute-force versions on small rows, odd ones included."""

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from fundrisk.llm import byte_bpe, chat_format, decontamination, jaccard_join, line_dedup, quality, sharding, substring_dedup, token_files, toxicity
from fundrisk.operators.components import connected_components

SCHEMA = "doc_id long, text string, rank int, label string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made up for the test: random texts, copies with changed words, shared passages, odd rows."""
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(pick.choices(words, k=70))
    rows = []
    for k in range(40):
        body = pick.choices(words, k=pick.choice([3, 9, 12, 150]))
        rows.append((len(rows), " ".join(body)))
        if k % 4 == 0:
            body[pick.randrange(len(body))] = "changed"
            rows.append((len(rows), " ".join(body)))
        if k % 7 == 0:
            rows.append((len(rows), f"Own {k}.\n{passage}\nend {k}"))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, rows[3][1]), (903, rows[3][1]), (None, rows[3][1]), (904, "long " * 40_000)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, 1, "x") for row in texts], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_that_an_earlier_document_has_are_removed(docs, texts, nothing):
    first = {}
    for key, text in texts:
        words = (text or "").split()
        for k in range(len(words) - 49):
            window = tuple(words[k : k + 50])
            if key is not None:
                first[window] = min(key, first.get(window, key))
    want = []
    for key, text in texts:
        words = (text or "").split()
        keep = [True] * len(words)
        for k in range(len(words) - 49):
            if key is not None and first[tuple(words[k : k + 50])] < key:
                keep[k : k + 50] = [False] * 50
        want.append((str(key), " ".join(w for w, k in zip(words, keep) if k)))
    got = substring_dedup.remove_repeated_passages(docs)
    assert sorted((str(r.doc_id), r.text) for r in got.collect()) == sorted(want)
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 80)])
def test_near_duplicate_groups(docs, texts, nothing, size, percent):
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
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicate_groups(docs, size=size, percent=percent).collect()}
    assert got.pop(None)[1] is None
    assert got == {key: (len(sets[key]), group[key]) for key in sets}
    if size == 5:
        assert jaccard_join.near_duplicate_groups(nothing).count() == 0


def test_repeated_lines(spark, nothing):
    long = "a line that is long enough to count as a run of its own, alone"
    rows = [(1, f"{long}\none"), (2, f"two\n {long} \nthree"), (3, "a\nb\n\nc\nd\nkept"), (4, "x\na\nb\nc\nd"), (5, "a\nb\nc"), (6, None), (None, long)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(docs).collect()}
    want = dict(rows) | {2: "two\nthree", 4: "x"}
    assert got == {key: (text, {2: 1, 4: 4}.get(key, 0)) for key, text in want.items()}
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_short_lines_count_together(spark):
    # Made up for the test: runs of two and three lines with 50 characters only in all.
    two = "Written by the people of the town\nand free for all to copy"
    three = "Printed on white paper\nin the old mill\nby the river side"
    rows = [(1, f"{two}\none\n{three}"), (2, f"two\n{two}"), (3, f"{three}\nthree"), (4, "in the old mill\nby the river side\nfour"), (5, "one")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == dict(rows) | {2: "two", 3: "three"}


def test_shards_are_even_and_keep_equal_texts_together(docs, texts, nothing):
    rows = sharding.assign_shards(docs.where("doc_id is null or doc_id != 904"), 3).collect()
    assert len(rows) == len(texts) - 1
    loads, slots, by_text = [0] * 3, {}, {}
    for r in rows:
        loads[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        by_text.setdefault((r.text_crc32, r["size"]), set()).add(r.shard)
    assert max(loads) - min(loads) < 0.05 * sum(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_text.values())
    assert sharding.assign_shards(nothing, 3).count() == 0


def test_token_files_hold_the_librarys_ids(spark, docs, texts, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition.decode())
    odd = ["Don't PANIC, it's 42!", "ÉCOLE ß µ½\xa0x ΣΑΣ", "a<|endoftext|>b", "東京 café 😀"]
    extra = spark.createDataFrame([(-k, t, 1, "x") for k, t in enumerate(odd, 1)], SCHEMA)
    token_files.write(docs.union(extra), definition, f"{tmp_path}/ids", end_id=1)
    got = sorted(token_files.read(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    wanted = {**dict(texts), **{-k: t for k, t in enumerate(odd, 1)}}
    at = 0
    for r in got:
        ids = [*tokenizer.encode(wanted[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert r.start == at and zlib.crc32(r.ids) == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        at += len(ids)
    keys = [r.doc_id for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0)) and len(keys) == len(texts) + 4


def test_words_that_share_a_piece_merge_it_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = file.read()
    encoder, library, merged = token_files.WordEncoder(definition), Tokenizer.from_str(definition.decode()), []

    class Model:
        def tokenize(self, piece):
            merged.append(piece)
            return library.model.tokenize(piece)

    encoder.model = Model()
    for text in ["River, river; (RIVER)", "river's river42", "a<|endoftext|>b river 東京 <|", "1a" * 100_000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text.encode()) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert sorted(merged) == sorted(["river", ",", ";", "(", ")", "'s", "4", "2", "1", "a"])


def test_chat_turns_round_trip(spark):
    # Made up for the test: turns that say control strings, escaped ones too.
    said = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s> <|turn|>", None, "", "plain"]
    rows = [(k, i, role, text) for k in (1, 2) for i, text in enumerate(said) for role in ("user", "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    back = chat_format.read_turns(chat_format.format_turns(turns, ranks), ranks).collect()
    want = sorted((c, t, r or "", x or "", (x or "") if r == "assistant" else "") for c, t, r, x in rows)
    assert sorted((r.conv_id, r.turn, r.role, r.text, r.trained) for r in back) == want
    assert all("</s>" not in r.formatted and r.formatted.count("<|turn|>") == 1 for r in back)


def test_quality_counts(spark, nothing):
    rows = [(1, "a b\na b\nc #$"), (2, "x " * 30), (3, None), (4, "é\n\n é\né")]
    got = {r.doc_id: r for r in quality.measure(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()}
    assert [got[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [6, 7, 2, 1, 0]
    assert got[2].n_repeat_words == 30 and got[3].n_words == 0 and got[3].in_band
    assert got[4].word_chars == 3 and got[4].n_dup_lines == 1
    assert quality.measure(nothing).count() == 0


def test_texts_that_compress_unlike_others_of_their_length_are_out_of_band(spark):
    # Made up for the test: random prose, and the same with a mark after every word.
    pick = random.Random(7)
    words = ["".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 9))) for _ in range(3000)]
    rows = [(k, " ".join(pick.choices(words, k=200))[:950]) for k in range(100)]
    rows += [(k, "&&& ".join(pick.choices(words, k=200))[:950]) for k in range(100, 105)]
    rows += [(k, " ".join(pick.choices(words, k=5000))) for k in range(105, 107)]
    got = quality.measure(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()
    assert {r.doc_id for r in got if not r.in_band} == set(range(100, 105))


def test_benchmark_items_are_found(spark, docs, nothing):
    items = spark.createDataFrame([(1, "Which river is the longest one here? It is the great one."), (2, "alpha beta gamma delta"), (3, None)], "item_id long, text string")
    leak = spark.createDataFrame([(5000, "word " * 300 + "which river is the longest one here?\nIt is the great one.*** more", 1, "x")], SCHEMA)
    found = decontamination.find_benchmark_items(docs.union(leak), items)
    assert [(r.doc, r.item) for r in found.collect()] == [(5000, 1)]
    assert decontamination.find_benchmark_items(nothing, items).count() == 0


def test_toxic_words_are_learnt(spark, nothing):
    # Made up for the test: "vile" and its forms mark toxic texts.
    pick = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfg" for b in ("alo", "emi", "iru", "oxa")]
    rows = [(k, " ".join(pick.choices(words, k=20) + (["vile" + pick.choice(["", "ness", "st"])] if k % 5 == 0 else [])), 1, "x") for k in range(300)]
    docs = spark.createDataFrame([*rows, (None, None, 1, "x")], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.learn(docs, labels)).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id is not None and r.doc_id % 5 == 0) for r in scored)
    assert toxicity.score(nothing, toxicity.learn(nothing, labels.limit(0))).count() == 0


def test_components_can_go_on_from_earlier_ones(spark, tmp_path):
    pick = random.Random(5)
    early = [(k, k + 1) for k in range(0, 60, 2)] + [(70, 70)]
    late = [(pick.randrange(90), pick.randrange(90)) for _ in range(25)]
    group = {k: {k} for pair in early + late for k in pair}
    for a, b in early + late:
        merged = group[a] | group[b]
        group.update(dict.fromkeys(merged, merged))
    first = connected_components(spark.createDataFrame(early, "a long, b long"), f"{tmp_path}/first")
    both = connected_components(spark.createDataFrame(late, "a long, b long"), f"{tmp_path}/both", first)
    labels = {r.node: r.label for r in both.collect()}
    assert both.count() == len(group) == len(labels)
    assert all((labels[a] == labels[b]) == (b in group[a]) for a in group for b in group)
