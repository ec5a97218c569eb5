"""Fill-in-the-middle examples against a version that splits texts with a regular expression."""

import hashlib
import random
import re

import pytest

from fundrisk.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
#: Made up for the test: characters of one to four bytes, every kind of white space and near misses of it.
PARTS = ["a", "b", "é", "東", "😀", " ", "  ", "\t", "\n", "\r\n", "\x0b", "\x0c", "\x08", "\x0e", "\x1f", "!", "\xa0", "\x7f", "<", "<P", "S>"]


def expected(key, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    rows = [(k, "".join(pick.choices(PARTS, k=pick.randint(1, 60)))) for k in range(3000)]
    return rows + [(5, rows[5][1]), (5, rows[5][1]), (-1, None), (-2, ""), (None, "a b c"), (None, None), (-3, "long words " * 30_000), (-4, "x" * 99_999), (-5, "a <M> b")]


def test_texts_are_cut_as_a_regular_expression_cuts_them(spark, rows):
    docs = spark.createDataFrame([(*r, "other", 7) for r in rows], "doc_id long, text string, form string, n int").repartition(3)
    made = fill_in_middle.fill_in_middle(docs).withColumn("restored", fill_in_middle.restored())
    got = sorted((str(r.doc_id), r[1:]) for r in made.collect())
    assert got == sorted((str(key), expected(key, text)) for key, text in rows)
    assert {r[1][1] for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
