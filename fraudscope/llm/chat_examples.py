"""Turn conversations into training examples: one per assistant turn, with all turns before it as context.

An example is the beginning of its conversation up to and including one reply, and only that reply is
trained on. The examples of a conversation so share their contexts. They are kept as one formatted text
per turn, with the turn's place in the conversation and the span of its reply: the space they take grows
with the conversation, not with its square. ``example_texts`` writes them out in full, and
``conversation_digests`` reads them back one after the other, without storing them.

Template: ``<turn user>``, line feed, text, ``</turn>``, line feed. Where a text itself holds ``<turn`` or
``</turn``, a backslash after the ``<`` keeps it apart; further backslashes there gain one more. All other
texts stay as they are. Roles are URL-encoded, which leaves ordinary ones unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.conversations import with_totals_before

OPEN, HEADER_END, CLOSE = "<turn ", ">\n", "</turn>\n"
#: Characters of written-out examples handed on at a time.
BATCH_CHARS = 4 << 20
#: Conversations whose digests are handed on at a time.
BATCH_ROWS = 1000
#: A turn of a formatted text, and what ``escaped`` made of a mark inside a text.
TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.S)
ESCAPED = re.compile(r"<\\(\\*/?turn)")


def escaped(text: Column) -> Column:
    """``text`` without anything that reads like the template's marks."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, start, formatted, loss_start, loss_end)`` per turn of ``turns``.

    ``position`` numbers the turns of a conversation from 0 and ``start`` counts the characters before
    the turn. The loss span, also in characters of the conversation, covers the text of an assistant
    turn and is null for others. Every turn with a span is an example.

    Turns go by ``turn``, nulls first; those with the same number by role and text, repeated rows
    included. Null roles and texts are empty. Rows without ``conv_id`` are left out. Other columns are
    not read; an empty table gives no rows.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), F.url_encode(role), F.lit(HEADER_END))
    body = escaped(text)
    rows = turns.select("conv_id", "turn", (role == "assistant").alias("reply"), F.length(head).alias("head"), F.length(body).alias("body"), F.concat(head, body, F.lit(CLOSE)).alias("formatted"))
    placed = with_totals_before(rows, {"position": F.lit(1).cast("long"), "start": F.length("formatted").cast("long")}, ties=["formatted"])
    loss_start = F.when(F.col("reply"), F.col("start") + F.col("head"))
    return placed.select("conv_id", "position", "start", "formatted", loss_start.alias("loss_start"), (loss_start + F.col("body")).alias("loss_end"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text, trained)`` from the formatted texts alone.

    ``trained`` is the text under the loss span, null for turns without one.
    """
    text_from = F.instr("formatted", "\n") + 1
    role = F.url_decode(F.substring("formatted", F.lit(len(OPEN) + 1), text_from - len(OPEN) - len(HEADER_END) - 1))
    text = F.substring("formatted", text_from, F.length("formatted") - text_from - len(CLOSE) + 1)
    trained = F.substring("formatted", F.col("loss_start") - F.col("start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select("conv_id", "position", role.alias("role"), unescaped(text).alias("text"), unescaped(trained).alias("trained"))


def written_out(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The examples of formatted turns that come in order, each with its whole context.

    Turns after a conversation's last reply follow as a text of their own, without a loss span. Only
    one text is held at a time.
    """
    turns = (turn for batch in batches for turn in batch.to_pylist())
    for _, own in groupby(turns, key=itemgetter("conv_id")):
        context, trained_to = "", 0
        for turn in own:
            context += turn.pop("formatted")
            if turn["loss_start"] is not None:
                trained_to = len(context)
                yield turn | {"text": context}
        if trained_to < len(context):
            yield turn | {"text": context[trained_to:]}


def _in_order(formatted: DataFrame) -> DataFrame:
    rows = formatted.select(F.col("conv_id").cast("long"), "position", "formatted", "loss_start", "loss_end")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "position")


def example_texts(formatted: DataFrame) -> DataFrame:
    """``(conv_id, position, text, loss_start, loss_end)``: every example with its whole context.

    The output grows with the square of a conversation's length. Give it the conversations whose
    examples are wanted.
    """

    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for example in written_out(batches):
            if example["loss_start"] is not None:
                held.append(example)
                size += len(example["text"])
            if size > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    return _in_order(formatted).mapInArrow(examples, "conv_id long, position long, text string, loss_start long, loss_end long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the examples hold of each conversation, read back from their texts: turns, trained texts and sizes.

    Every example is written out with its context and read. The longest one, with the turns that follow
    the last reply, gives the turns, and the loss spans of all give the trained texts. ``formatted_chars``
    counts the characters of all examples and of those last turns; ``stored_chars`` counts each turn once.
    """

    def read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, examples in groupby(written_out(batches), key=itemgetter("conv_id")):
            longest = rest = ""
            n_examples = n_turns = loss_chars = formatted_chars = 0
            trained, turns = hashlib.sha256(), hashlib.sha256()
            for example in examples:
                text = example["text"]
                formatted_chars += len(text)
                if example["loss_start"] is None:
                    rest = text
                    continue
                longest, n_examples = text, n_examples + 1
                reply = ESCAPED.sub(r"<\1", text[example["loss_start"] : example["loss_end"]])
                loss_chars += len(reply)
                trained.update(reply.encode())
            for turn in chain(TURN.finditer(longest), TURN.finditer(rest)):
                n_turns += 1
                turns.update(f"{unquote_plus(turn[1])}\n{ESCAPED.sub(r'<\1', turn[2])}\n".encode())
            sizes = (loss_chars, trained.hexdigest(), formatted_chars, n_examples, len(longest) + len(rest))
            found.append(dict(zip(schema.names, (conv_id, n_turns, turns.hexdigest(), *sizes))))
            if len(found) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    texts = ["turns_sha256", "loss_sha256"]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_examples", "stored_chars"]
    schema = pa.schema([(n, pa.string() if n in texts else pa.int64()) for n in names])
    return _in_order(formatted).mapInArrow(read_back, ", ".join(f"{n} {'string' if n in texts else 'long'}" for n in names))
