"""Format conversations for training, with the spans that the model learns to write.

Texts may hold the format's own control strings.  Each of them, and each backslash, gets a
backslash before it, so a reader can tell them from real marks and restore the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyline.llm.template import compile_template

CONTROLS = ("<turn>", "<text>", "</turn>")
TEMPLATE = (
    "{% for turn in turns %}<turn>{{ turn.role | escape }}<text>"
    '{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% endgeneration %}'
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
#: A longer conversation continues in another row.
PART_CHARS = 1 << 20

_ESCAPED = re.compile("|".join(map(re.escape, ("\\", *CONTROLS))))
_MARK = re.compile(rf"\\({_ESCAPED.pattern})|{'|'.join(map(re.escape, CONTROLS))}")
_SPANS = "array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    return _ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _MARK.sub(lambda m: m[1] or m[0], text)


def _none(value):
    return value if isinstance(value, str) else None


def _conversations(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, Iterator]]:
    """Runs of rows of one conversation, across batches and without gathering them."""
    rows = chain.from_iterable(frame.itertuples(index=False) for frame in frames)
    return groupby(rows, lambda r: (r.nameless, r.key))


def _formatted(template: str, part_chars: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, {"escape": escape, "trim": str.strip})
        done, size = [], 0
        for (nameless, key), rows in _conversations(frames):
            part, text, spans, at = 0, [], [], 0
            for piece, marked in render(turns=({"role": _none(r.role), "text": _none(r.text)} for r in rows)):
                if at and at + len(piece) > part_chars:
                    yield _parts([(nameless, key, part, "".join(text), spans)])
                    part, text, spans, at = part + 1, [], [], 0
                if marked and piece:
                    spans.append({"start": at, "end": at + len(piece)})
                text.append(piece)
                at += len(piece)
            done.append((nameless, key, part, "".join(text), spans))
            size += at
            if size > part_chars or part:
                yield _parts(done)
                done, size = [], 0
        yield _parts(done)

    return run


def _parts(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["nameless", "key", "part", "formatted", "learned"])


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """(nameless, key, part, formatted, learned): every conversation in the template's format.

    ``conversations`` has conv_id, turn, role and text; turns are taken in the order of
    ``turn``, ties in that of role and text, repeated rows as often as they come.  A null
    role or text is empty.  ``key`` is the conv_id; rows without one form the conversation
    marked ``nameless``.  ``learned`` holds the spans of generation blocks, in characters of
    ``formatted``.  A conversation above ``part_chars`` goes on in further parts, cut between
    pieces of the template; the parts of one conversation lie in one partition, in order.
    """
    rows = conversations.select(
        F.col("conv_id").isNull().alias("nameless"), F.coalesce("conv_id", F.lit(0)).cast("long").alias("key"), "turn", "role", "text"
    )
    rows = rows.repartition("nameless", "key").sortWithinPartitions("nameless", "key", "turn", "role", "text").drop("turn")
    return rows.mapInPandas(_formatted(template, part_chars), f"nameless boolean, key long, part int, formatted string, learned {_SPANS}")


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out = []
    for (nameless, key), parts in _conversations(frames):
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = learned_chars = chars = 0
        open_turn = False  # between <turn> and </turn>; a turn may go on in the next part
        for part in parts:
            text, at = part.formatted, 0
            chars += len(text)
            for mark in _MARK.finditer(text):
                if open_turn:
                    turns.update(text[at : mark.start()].encode())
                    turns.update((mark[1] or {"<text>": "\n", "</turn>": "\n"}[mark[0]]).encode())
                if mark[0] in ("<turn>", "</turn>"):
                    open_turn = mark[0] == "<turn>"
                    n_turns += open_turn
                at = mark.end()
            if open_turn:
                turns.update(text[at:].encode())
            for span in part.learned:
                own = unescape(text[span["start"] : span["end"]])
                learned.update(own.encode())
                learned_chars += len(own)
        out.append((nameless, key, n_turns, turns.hexdigest(), learned_chars, learned.hexdigest(), chars))
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=_DIGESTS)
            out = []
    yield pd.DataFrame(out, columns=_DIGESTS)


_DIGESTS = ["nameless", "key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def read_back(formatted: DataFrame) -> DataFrame:
    """What the default format's marks say of each conversation, as counts and digests.

    ``turns_sha256`` is over role, line break, text, line break of every turn and
    ``loss_sha256`` over all learned text, both unescaped and in UTF-8.  Takes the result of
    ``format_conversations`` as it is, without a shuffle between.
    """
    schema = "nameless boolean, key long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    digests = formatted.mapInPandas(_read, schema)
    return digests.select(F.when(~F.col("nameless"), F.col("key")).alias("conv_id"), *_DIGESTS[2:])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what a reader gets back from the formatted text."""
    return read_back(format_conversations(conversations))
