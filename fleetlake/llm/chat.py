"""Chat formatting that can be read back: every rendered conversation is reparsed.

A turn is rendered between markers that name its role. Texts may hold such
markers themselves, or those of other chat templates, which a tokenizer would
take for control tokens. After rendering, a deterministic parser reads the turn
back and fails on any control string outside its place; if what it recovers is
not the source, the content is escaped (one backslash inside each control
string) and checked again.

Defined results for odd input: null texts and roles are empty; a line break in
a role becomes a space; turns are ordered
by number (null first), then role, then text; repeated rows are turns of their
own; an empty table gives no conversations; further columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_BARE = re.compile("|".join(map(re.escape, CONTROL)))
_MARKED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))
_ANY = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))


def escape(text: str) -> str:
    """Put one more backslash inside every control string, escaped or not."""
    return _ANY.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _MARKED.sub(lambda m: m[0][0] + m[0][2:], text)


def parse(formatted: str) -> list[tuple[str, int, int]]:
    """(role, begin, end) of each turn, the range being its text; an error if the grammar is broken."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        stop = _BARE.search(formatted, line + 1)
        if not formatted.startswith(START, at) or line < 0 or not stop or stop[0] != END:
            raise ValueError(f"no turn at character {at}")
        turns.append((formatted[at + len(START):line], line + 1, stop.start()))
        if not formatted.startswith("\n", stop.end()):
            raise ValueError(f"turn not closed at character {stop.end()}")
        at = stop.end() + 1
    return turns


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation as (role, text), unescaped."""
    return [(unescape(role), unescape(formatted[begin:end])) for role, begin, end in parse(formatted)]


def render(role: str, text: str) -> str:
    """One turn as text; its content is escaped only if it does not come back as it was."""
    for change in (str, escape):
        formatted = f"{START}{change(role)}\n{change(text)}{END}\n"
        try:
            if read_back(formatted) == [(role, text)]:
                return formatted
        except ValueError:
            continue
    raise ValueError("a role must be one line")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, formatted, loss): each conversation as one text and the character ranges that training scores."""
    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render(role, text) for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "formatted"])

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"begin": begin, "end": end} for role, begin, end in parse(text) if role == "assistant"]
                     for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)],
                                             [*batch.schema.names, "loss"])

    role = F.regexp_replace(F.coalesce(F.col(role_col).cast("string"), F.lit("")), "\n", " ")
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    conv, turn = (rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    whole = (rows.mapInArrow(rendered, f"conv_id {conv}, turn {turn}, role string, text string, formatted string")
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "formatted")))
                                     .alias("turns"))
             .select("conv_id", F.array_join(F.transform("turns", lambda t: t["formatted"]), "").alias("formatted")))
    return whole.mapInArrow(masked, f"conv_id {conv}, formatted string, loss array<struct<begin:int,end:int>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text under the loss mask."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = read_back(text)
                scored = "".join(unescape(text[s["begin"]:s["end"]]) for s in spans)
                rows.append((len(found), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in found).encode()).hexdigest(),
                             len(scored), hashlib.sha256(scored.encode()).hexdigest(), len(text)))
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["conv_id", *names])

    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = format_conversations(turns)
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
