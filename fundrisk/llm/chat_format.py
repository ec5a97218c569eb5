"""Chat conversations as token ids with a loss mask.

A turn is assembled from parts that are encoded separately: a reserved id, the role, a reserved id,
the text, a reserved id. Text can therefore never turn into a control id. Control strings inside
texts are escaped as well, so the formatted text stays unambiguous where it is read as a string:
a backslash goes behind the first character, and one more where backslashes stand already.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.byte_bpe import vocabulary
from fundrisk.llm.text import list_array, slices

#: Strings of the reserved ids, which follow the vocabulary's own.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
RESERVED = [TURN, TEXT, END]
#: Strings that chat templates use as controls.
CONTROLS = [*RESERVED, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>", "<|im_start|>", "<|im_end|>"]

_REST = "|".join(regex.escape(control[1:]) for control in CONTROLS)
_PLAIN = regex.compile(rf"([<\[]\\*)(?={_REST})")
_ESCAPED = regex.compile(rf"([<\[]\\*)\\(?={_REST})")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: DataFrame, ranks: bytes, trained_role: str = "assistant") -> DataFrame:
    """Token ids of every turn: ``conv_id``, ``turn``, ``ids`` and ``in_loss`` (1 on the trained role's texts).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Null
    roles and texts count as empty. Every row is a turn, repeated ones too. A conversation's ids are
    those of its turns in order.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(ranks)
        turn, text, end = (len(bpe.lengths) + k for k in range(len(RESERVED)))
        for batch in slices(batches, "text"):
            rows = batch.num_rows
            roles = [escape(r or "") for r in batch["role"].to_pylist()]
            ids, counts = bpe.encode(roles + [escape(t or "") for t in batch["text"].to_pylist()])
            counts = counts.reshape(2, rows)
            ends = np.cumsum(counts[0] + counts[1] + 3)
            starts = ends - (counts[0] + counts[1] + 3)
            texts = starts + 2 + counts[0]
            out = np.full(int(ends[-1]), -1, np.int32)
            out[starts], out[texts - 1], out[ends - 1] = turn, text, end
            # ids of roles and texts in the order of their places
            number = np.repeat(np.arange(2 * rows), counts.reshape(-1))
            order = np.argsort(number % rows * 2 + number // rows, kind="stable")
            out[out < 0] = ids[order]
            steps = np.zeros(len(out) + 1, np.int8)
            trained = np.array([r == trained_role for r in batch["role"].to_pylist()])
            full = trained & (counts[1] > 0)
            steps[texts[full]], steps[ends[full] - 1] = 1, -1
            lists = [list_array(out, ends - starts, pa.int32()), list_array(np.cumsum(steps[:-1], dtype=np.int8), ends - starts, pa.int8())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *lists], ["conv_id", "turn", "ids", "in_loss"])

    rows = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    return rows.mapInArrow(formatted, f"conv_id {kinds[0]}, turn {kinds[1]}, ids array<int>, in_loss array<tinyint>")


def read_turns(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Turns from their ids: ``conv_id``, ``turn``, ``role``, ``text``, ``trained`` (text under the mask), ``formatted``."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(ranks)
        own = len(bpe.lengths)

        def plain(ids: np.ndarray) -> str:
            count = np.array([len(ids)])
            return bpe.decode(ids, bpe.offsets(ids, count), count)[0].tobytes().decode()

        for batch in batches:
            roles, texts, trained, whole = [], [], [], []
            for ids, in_loss in zip(batch["ids"], batch["in_loss"]):
                ids, in_loss = ids.values.to_numpy(), in_loss.values.to_numpy()
                _, middle, end = np.flatnonzero(ids >= own)
                role, text = plain(ids[1:middle]), plain(ids[middle + 1 : end])
                roles.append(unescape(role))
                texts.append(unescape(text))
                trained.append(unescape(plain(ids[in_loss == 1])))
                whole.append(TURN + role + TEXT + text + END)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], *(pa.array(x, pa.string()) for x in (roles, texts, trained, whole))],
                ["conv_id", "turn", "role", "text", "trained", "formatted"],
            )

    kinds = [formatted.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    schema = f"conv_id {kinds[0]}, turn {kinds[1]}, role string, text string, trained string, formatted string"
    return formatted.select("conv_id", "turn", "ids", "in_loss").mapInArrow(parsed, schema)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Digests of each conversation from :func:`read_turns`'s rows, in turn order.

    Turns stream through the digests in sorted order, so a conversation of any length needs no
    more memory than a batch. Turns with one number are ordered by role and text.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state: list | None = None

        def done(states: list[list]) -> pa.RecordBatch:
            rows = [(s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]) for s in states]
            kinds = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            key_type, ended = batch.schema.field("conv_id").type, []
            for key, role, text, trained, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "trained", "size"))):
                if state is None or state[0] != key:
                    if state:
                        ended.append(state)
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(trained)
                state[4].update(trained.encode())
                state[5] += size
            if ended:
                yield done(ended)
        if state:
            yield done([state])

    rows = turns.select("conv_id", "turn", "role", "text", "trained", F.length("formatted").alias("size"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(digested, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
