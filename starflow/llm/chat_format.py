"""Chat formatting: every assistant turn becomes a training example of its own.

An example holds all turns before the reply as context and then the reply, which alone is
trainable. Turns are marked with control strings; where a text itself contains a control
string, a backslash is put into it, so no text can end its turn, and reading the example
back restores the text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Control strings of common chat templates: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")
# Characters of examples sent on at once.
_BATCH_CHARS = 4_000_000
TRAINED_ROLE = "assistant"

EXAMPLES = "conv_id long, example long, text string, reply_start long, reply_end long"
CONVERSATIONS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, examples long"
)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Examples of conversations whose turns arrive one after another, in order."""
    out: list[tuple] = []
    size, conv, example, context, open_turns = 0, None, 0, "", False
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()), ("reply_start", pa.int64()), ("reply_end", pa.int64())])

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)

    for b in batches:
        for conv_id, role, text in zip(*(b[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv_id != conv:
                if open_turns:
                    out.append((conv, example, context, None, None))
                conv, example, context = conv_id, 0, ""
            head = f"{START}{escape(role or '')}\n"
            start = len(context) + len(head)
            context += f"{head}{escape(text or '')}{END}"
            open_turns = role != TRAINED_ROLE
            if not open_turns:
                out.append((conv, example, context, start, len(context) - len(END)))
                example += 1
                size += len(context)
            if size > _BATCH_CHARS:
                yield batch()
                out.clear()
                size = 0
    if open_turns:
        out.append((conv, example, context, None, None))
    if out:
        yield batch()


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (conv_id, turn, role, text): conv_id, example, text, reply_start, reply_end.

    Only text[reply_start:reply_end] is trainable. Turns after the last reply, and
    conversations without one, end in an example without a trainable part, so no turn is
    lost. NULL roles and texts count as empty; turns with equal or NULL numbers follow each
    other by role and text. A task reads its conversations turn by turn and holds one
    conversation's text at a time. The examples of a conversation stay together, in order.
    """
    order = ["conv_id", F.asc_nulls_last("turn"), "role", "text"]
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    return ordered.select("conv_id", "role", "text").mapInArrow(_examples, EXAMPLES)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted example."""
    turns = (t.split("\n", 1) for t in text.removesuffix(END).split(END + START)) if text else ()
    return [(unescape(role.removeprefix(START)), unescape(said)) for role, said in turns]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, last, chars, count, loss_chars, loss = None, "", 0, 0, 0, hashlib.sha256()
    rows: list[tuple] = []

    def close() -> None:
        turns = parse_turns(last)
        said = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode("utf-8", "surrogatepass"))
        rows.append((conv, len(turns), said.hexdigest(), loss_chars, loss.hexdigest(), chars, count))

    fields = [f.split() for f in CONVERSATIONS.split(", ")]
    names, schema = [name for name, _ in fields], pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in fields])
    for b in batches:
        for conv_id, text, start, end in zip(*(b[c].to_pylist() for c in ("conv_id", "text", "reply_start", "reply_end")), strict=True):
            if conv_id != conv:
                if count:
                    close()
                conv, chars, count, loss_chars, loss = conv_id, 0, 0, 0, hashlib.sha256()
            last, chars, count = text, chars + len(text), count + 1
            if start is not None:
                reply = unescape(text[start:end])
                loss_chars += len(reply)
                loss.update(reply.encode("utf-8", "surrogatepass"))
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=schema)
            rows.clear()
    if count:
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=schema)


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Read ``reply_examples`` back: per conversation its turns and trainable text, as counts and digests.

    turns_sha256 covers role, line feed, text and line feed of every turn; loss_sha256 the
    trainable texts in order with nothing between; formatted_chars adds up all examples.
    """
    return examples.mapInArrow(_summaries, CONVERSATIONS)
