"""Deletion of repeated runs of lines, with DataFrame functions only.

The corpus is a set of line-id sequences, one for each document. Their suffixes are ranked by
prefix doubling: the rank by 2h lines is the place of the pair (rank by h lines here, rank by h
lines h further on) among all such pairs. Suffixes of equal rank form an interval of the suffix
array whose longest common prefix is at least h lines. A suffix that is alone has no repeated run
and is dropped, so later steps work on repeated lines only. Runs of lengths between two doublings
are pairs that overlap: three lines are the rank by two lines here and the one a line further on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrisk.session import run_dir

LINE = ["doc", "version", "seq"]
SPACES = " \t\v\f\r"


def _saved(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write and reread: ranks must not be computed anew when an executor is lost."""
    rows.write.parquet(f"{folder}/{name}")
    return rows.sparkSession.read.parquet(f"{folder}/{name}")


def _ranked(rows: DataFrame, by: list[str], folder: str, name: str, once: bool = False) -> DataFrame:
    """Rows whose ``by`` values occur more than once, with their ``rank`` in the order of ``by``.

    ``once`` keeps one of the lines that repeated input rows give for one place.
    """
    repeated = rows.groupBy(*by).count().where("count > 1").orderBy(*by)
    ranks = _saved(repeated.select(*by, F.monotonically_increasing_id().alias("rank")), folder, f"{name}-ranks")
    found = rows.join(ranks, by).drop(*by)
    return _saved(found.dropDuplicates(LINE) if once else found, folder, name)


def _later_copies(suffixes: DataFrame, lines: int) -> DataFrame:
    """The lines of all runs of ``lines`` lines that begin a suffix which is not the first of its rank."""
    first = suffixes.groupBy("rank").agg(F.min(F.struct(*LINE)).alias("first"))
    later = suffixes.join(first, "rank").where(F.struct(*LINE) != F.col("first"))
    return later.select("doc", "version", F.explode(F.sequence("seq", F.col("seq") + lines - 1)).alias("seq"))


def removed_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 50, min_lines: int = 4) -> DataFrame:
    """Lines to delete: ``doc`` and ``version`` (the text's hash), ``removed`` (their sorted numbers from 0).

    A repeated run counts if it has ``min_lines`` lines, or ``min_chars`` characters in all its lines
    together. Its first copy stays, in the order of keys and then of lines; of copies that overlap,
    what comes before the second one stays. White space around a line (tabs and carriage returns too)
    does not count, and blank lines neither make nor break a run. Repeated input rows are one document.
    """
    folder = run_dir(docs.sparkSession, "line-dedup")
    bare = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)))
    numbered = F.transform(bare, lambda line, at: F.struct(at.alias("line"), F.xxhash64(line).alias("a"), F.hash(line).alias("b"), F.length(line).alias("chars")))
    lines = (
        docs.where(F.col(key).isNotNull())
        .select(F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(F.filter(numbered, lambda x: x.chars > 0)).alias("seq", "x"))
        .select("doc", "version", "seq", "x.*")
    )
    suffixes = _ranked(lines, ["a", "b"], folder, "suffixes-1", once=True)
    places = suffixes.select(*LINE, "line")
    long_enough = F.aggregate("chars", F.lit(0), lambda total, chars: total + chars) >= min_chars
    runs, depth = suffixes.select(*LINE, "rank", F.array("chars").alias("chars")), 1
    found = _later_copies(runs.where(long_enough) if min_lines > 1 else runs, 1)
    while depth < min_lines:
        suffixes = runs
        for length in range(depth + 1, min(2 * depth, min_lines) + 1):
            more = length - depth
            ahead = suffixes.select("doc", "version", (F.col("seq") - more).alias("seq"), F.col("rank").alias("then"), F.slice("chars", -more, more).alias("more"))
            pairs = suffixes.join(ahead, LINE).select(*LINE, F.col("rank").alias("here"), "then", F.concat("chars", "more").alias("chars"))
            runs = _ranked(pairs, ["here", "then"], folder, f"suffixes-{length}")
            found = found.union(_later_copies(runs.where(long_enough) if length < min_lines else runs, length))
        depth *= 2
    found = found.distinct()
    return found.join(places, LINE).groupBy("doc", "version").agg(F.sort_array(F.collect_set("line")).alias("removed"))


def _without(lines: Column, removed: Column) -> Column:
    """``lines`` without the numbers in ``removed``: the slices between its gaps."""
    edges = F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines)))
    gaps = F.transform(F.sequence(F.lit(1), F.size(edges) - 1), lambda k: F.struct(F.get(edges, k - 1).alias("a"), F.get(edges, k).alias("b")))
    return F.flatten(F.transform(gaps, lambda g: F.slice(lines, g.a + 2, g.b - g.a - 1)))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 50, min_lines: int = 4) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and ``n_removed_lines``.

    Every row and column stays. Null texts stay null, and rows without a key are left as they are:
    they are neither first copies nor later ones. Equal rows count as one document and get the same
    text. A column ``n_removed_lines`` of the input is replaced. See :func:`removed_lines` for what is repeated.
    """
    removed = removed_lines(docs, key, text, min_chars, min_lines).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("removed").alias("_removed")
    )
    match = (docs[key] == removed["_doc"]) & (F.xxhash64(docs[text]) == removed["_version"])
    joined = docs.join(removed.hint("shuffle_hash"), match, "left")
    gone = removed["_removed"]
    kept = F.when(gone.isNull(), docs[text]).otherwise(F.array_join(_without(F.split(docs[text], "\n"), gone), "\n"))
    columns = [kept.alias(text) if c == text else docs[c] for c in docs.columns if c.lower() != "n_removed_lines"]
    return joined.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias("n_removed_lines"))
