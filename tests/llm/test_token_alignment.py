"""Aligned vocabularies against the tokenizers' own libraries and a token-by-token alignment."""

import io
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundrisk.llm import token_alignment

#: Made up for the test: fragments that the two vocabularies cut in different places, control strings among them.
PARTS = ["the", " the", " river", "ing", " ", "  ", "\n", "\t", "é", "ção", " 東京", "😀", "1234", " 56", "!", "...", "<s>", "<|endoftext|>", " Unaligned", "▁"]


def token_bytes(pieces, i):
    piece = pieces.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(files, texts):
    """Each text's token counts, groups and links."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    out = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        coded = first.encode(" " + text, add_special_tokens=False) if text else None
        a = coded.ids if text else []
        b = second.encode(text) if text else []
        if b"".join(token_bytes(second, i) for i in b) != whole:
            a = b = []
        ends, at = {}, 0
        for k, i in enumerate(b):
            at += len(token_bytes(second, i))
            ends[at] = k
        at, i, j, groups, links = 0, 0, 0, [], []
        for k, token in enumerate(a):
            at += len(first.id_to_token(token))  # one character of a byte-level token is one byte
            if at in ends:
                groups.append(",".join(map(str, a[i : k + 1])) + "|" + ",".join(map(str, b[j : ends[at] + 1])))
                links.append((token, b[ends[at]]))
                i, j = k + 1, ends[at] + 1
        out.append((len(a), len(b), ";".join(groups), links))
    return out


def test_alignment_equals_a_token_by_token_one(spark, files, tmp_path):
    pick = random.Random(8)
    rows = [(k, "".join(pick.choices(PARTS[: pick.choice([12, 20])], k=pick.randint(1, 50)))) for k in range(1500)]
    rows += [(7, rows[7][1]), (7, rows[7][1]), (None, "a river"), (-1, None), (-2, ""), (-3, "x" * 5000), (-4, "word and word " * 20_000), (-5, " ")]
    want = brute_force(files, [text for _, text in rows])
    counts = Counter(link for *_, links in want for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)

    with open(files[0], "rb") as one, open(files[1], "rb") as other:
        ranks, model = token_alignment.byte_level_ranks(one.read()), other.read()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, groups string").repartition(4)
    token_alignment.align(docs, ranks, model).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{tmp_path}/aligned")
    aligned = spark.read.parquet(f"{tmp_path}/aligned")
    token_alignment.link_counts(aligned).write.parquet(f"{tmp_path}/counts")
    support = token_alignment.link_support(aligned, spark.read.parquet(f"{tmp_path}/counts"), "row")
    got = aligned.join(support, "row", "left").collect()
    found = [
        (str(r.doc_id), r.n_a, r.n_b, r.groups, [divmod(x, token_alignment.SHIFT) for x in r.links], r.n_best or 0, r.count_sum or 0) for r in got
    ]
    assert sorted(found) == sorted(
        (str(key), *w, sum(counts[x] == most[x[1]] for x in w[3]), sum(counts[x] for x in w[3])) for (key, _), w in zip(rows, want)
    )
    assert any(w[0] == 0 for w in want[:1500]) and any("," in w[2] for w in want)


def aligner_of(files):
    with open(files[0], "rb") as one, open(files[1], "rb") as other:
        return token_alignment.Aligner(token_alignment.byte_level_ranks(one.read()), other.read())


def plain(found):
    return [(a, b, groups, [divmod(x, token_alignment.SHIFT) for x in memoryview(links).cast("q")]) for a, b, groups, links in found]


def test_words_are_encoded_once_whatever_stands_around_them(files, monkeypatch):
    aligner, encoded = aligner_of(files), []
    encode = aligner.b.encode
    monkeypatch.setattr(aligner.b, "encode", lambda words: encoded.extend(words) or encode(words))
    texts = ["the river and the bank", "bank and river", "and the  bank\n the river ", "", "river " * 1000 + "x" * 200]
    for text in texts + texts:
        assert plain(aligner.align([text])) == brute_force(files, [text])
    assert sorted(encoded) == sorted(["the", "river", "and", "bank", " bank\n the", "river ", *["x" * 200] * 2])


def test_pieces_that_reach_over_words(files, tmp_path):
    model = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(["the river and the bank of the river", "on the bank of a river"] * 50), model_writer=model, model_type="bpe",
        vocab_size=330, byte_fallback=True, split_by_whitespace=False, normalization_rule_name="identity", remove_extra_whitespaces=False,
        hard_vocab_limit=False, minloglevel=2,
    )
    path = tmp_path / "over_words.model"
    path.write_bytes(model.getvalue())
    texts = ["the bank of the river", "a river and  the bank ", "on the river"]
    want = brute_force((files[0], str(path)), texts)
    assert plain(aligner_of((files[0], path)).align(texts)) == want and want[0][1] < 5


def test_empty_table(spark, files):
    with open(files[0], "rb") as one, open(files[1], "rb") as other:
        rows = token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), token_alignment.byte_level_ranks(one.read()), other.read())
    assert rows.count() == 0 and token_alignment.link_counts(rows).count() == 0
