"""Format conversations as training windows with a loss mask.

Running sums of the turns' tokens cut a conversation into windows of whole
turns. A later window begins with the system turn and with the last turns
before it, as far as a budget allows. Those are there to be read only: each
assistant text is a target once, in the window where it is new.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import NO_ID, id_of, slices, stored
from giftlens.llm.packing import tokenizer
from giftlens.llm.running import with_running_sum

NEW_TOKENS = 1536
HISTORY_TOKENS = 384

# What marks turns here or in common templates. One more backslash after the first
# character makes it plain text, one less brings it back.
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:\||s>|INST\]))")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:\||s>|INST\]))")
TURN = re.compile(r"<\|turn ([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

WINDOW = "conv long, window long, text string, repeated int, loss array<struct<start:int,end:int>>"
SCHEMA = pa.schema(
    [
        ("conv", pa.int64()),
        ("window", pa.int64()),
        ("text", pa.string()),
        ("repeated", pa.int32()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted window."""
    return [(unquote(role), unescape(text)) for role, text in TURN.findall(formatted)]


def marked(role: str, text: str) -> tuple[str, str, str]:
    """A turn's opening mark, escaped text and closing mark. Turns end with a line end and begin
    with a symbol, which no token spans, so a window has as many tokens as its turns together."""
    return f"<|turn {quote(role, safe=' ')}|>\n", escape(text), "<|end|>\n"


def render(turns: list[dict]) -> tuple[str, int, list[dict]]:
    """A window's text, how many of its first turns are repeated, and its loss mask in code points."""
    parts, at, repeated, loss = [], 0, 0, []
    for turn in turns:
        head, body, tail = marked(turn["role"], turn["text"])
        repeated += turn["kind"] < 2
        if turn["kind"] == 2 and turn["role"] == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        at += len(head) + len(body) + len(tail)
        parts += (head, body, tail)
    return "".join(parts), repeated, loss


def formatted_windows(conversations: DataFrame, ranks: bytes, new: int = NEW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of each conversation of ``conversations`` (conv_id, turn, role, text).

    A window has at most ``new`` tokens of new turns, marks included. Turns are never
    cut, so one that is longer alone has a longer window of its own. Before them
    come the first turn, if its role is system, and the last turns before the
    window, together within ``history`` tokens (at most ``new``); only a system
    turn that is longer alone exceeds them. ``ranks`` is the content of a byte-pair
    rank file.

    Returns ``conv_id``, ``window`` (how many tokens of the conversation lie before it), ``text``, ``repeated`` (how many of its first turns an
    earlier window has too) and ``loss``, the stretches of ``text`` in code
    points that are targets: the texts of new assistant turns.

    Turns are ordered by ``turn``, NULL first, then by role and text. A NULL role
    or text counts as empty, a NULL conv_id as one more conversation. Repeated
    rows are turns of their own. Runs Spark jobs when called.
    """
    if history > new:
        raise ValueError("history must not be above new")
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_ID)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks).encode_ordinary
        for batch in slices(batches):
            said = zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)
            sizes = np.array([len(encode("".join(marked(*turn)))) for turn in said], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes)], names=[*batch.schema.names, "tokens"])

    counted = turns.mapInArrow(count, "conv long, turn long, role string, text string, tokens long")
    # Every turn has tokens, so ``before`` orders a conversation's turns and a stretch has a bounded number.
    placed = stored(with_running_sum(counted, "conv", ["turn", "role", "text"], "tokens", "before").withColumn("stretch", F.expr(f"before div {new}")))
    # Turns that begin in the same stretch of ``new`` tokens share a window. Only the last can reach
    # beyond the stretch; if that makes them too long together, it has a window of its own.
    stretches = placed.groupBy("conv", "stretch").agg(
        F.min("before").alias("first"), F.max("before").alias("last"), F.max(F.col("before") + F.col("tokens")).alias("end")
    )
    stretches = stretches.select("conv", "stretch", "first", F.when(F.col("end") - F.col("first") > new, F.col("last")).otherwise(F.col("first")).alias("last"))
    row = F.struct("before", "role", "text")
    window = F.when(F.col("before") == F.col("last"), F.col("last")).otherwise(F.col("first")).alias("window")
    fresh = placed.join(stretches, ["conv", "stretch"]).select("conv", window, F.lit(2).alias("kind"), row.alias("row"))

    is_system = "before = 0 and role = 'system'"
    system = placed.where(is_system).select("conv", row.alias("row"), F.col("tokens").alias("own"))
    begun = stretches.select("conv", "stretch", F.explode(F.array_distinct(F.array("first", "last"))).alias("window")).where("window > 0")
    begun = begun.join(system, "conv", "left")
    later = begun.where("own is not null").select("conv", "window", F.lit(0).alias("kind"), "row")
    # A turn can be repeated by windows that begin in its own stretch or in the next.
    near = placed.where(f"not ({is_system})").select("conv", row.alias("turn"), F.explode(F.expr(f"sequence(stretch, (before + {history}) div {new})")).alias("stretch"))
    room = history - F.coalesce("own", F.lit(0))
    repeats = (F.col("turn.before") < F.col("window")) & (F.col("turn.before") >= F.col("window") - room)
    earlier = near.join(begun.drop("row"), ["conv", "stretch"]).where(repeats).select("conv", "window", F.lit(1).alias("kind"), F.col("turn").alias("row"))
    every = fresh.unionByName(earlier).unionByName(later)
    grouped = every.groupBy("conv", "window").agg(F.sort_array(F.collect_list(F.struct("kind", "row"))).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                out = []
                for x in batch.slice(at, 64).to_pylist():
                    text, repeated, loss = render([{"kind": t["kind"], **t["row"]} for t in x["turns"]])
                    out.append({"conv": x["conv"], "window": x["window"], "text": text, "repeated": repeated, "loss": loss})
                yield pa.RecordBatch.from_pylist(out, schema=SCHEMA)

    written = grouped.mapInArrow(write, WINDOW)
    return written.select(id_of("conv").alias("conv_id"), "window", "text", "repeated", "loss")
