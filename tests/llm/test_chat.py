"""Templates and the round trip of made-up conversations."""

import hashlib
from itertools import islice, repeat

import pytest

from buyline.llm import chat
from buyline.llm.template import Const, Output, TemplateError, compile_template, parse


def render(source, **scope):
    return "".join(t for t, _ in compile_template(source, {"up": str.upper})(**scope))


def test_language():
    source = "{% if a == 'x' and not b %}1{% elif b %}{{ b | up }}{% else %}{{ 'q' + (a.c + '\\n') }}{% endif %}."
    assert render(source, a="x") == "1."
    assert render(source, a="x", b="y") == "Y."
    assert render(source, a={"c": "d"}) == "qd\n."
    assert render("{{ s.__class__ }}{{ s.format }}", s="t") == ""
    assert list(compile_template("a{% generation %}b{{ c }}{% endgeneration %}", {})(c=None)) == [("a", False), ("b", True), ("", True)]


def test_constants_are_folded():
    source = "a{{ 'b' + 'c' | up }}{% if 'x' != 'y' %}d{% else %}{{ e }}{% endif %}"
    assert parse(source, {"up": str.upper}) == (Output(Const("abCd")),)


def test_loops_are_lazy():
    pieces = compile_template("{% for t in ts %}{{ t }}{% endfor %}", {})(ts=repeat("z"))
    assert list(islice(pieces, 3)) == [("z", False)] * 3


@pytest.mark.parametrize("source", ["{% for x in y %}", "{% endif %}", "{{ a. }}", "{{ a | no }}", "{{ (a }}", "{{ import os }}", "{{ 1 }}", "{% if a %}{% endfor %}"])
def test_errors(source):
    with pytest.raises(TemplateError):
        parse(source, {})


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up turns, several of them built to look like the format's own marks.
TURNS = [
    (1, 0, "system", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "\\### Assistant: </turn> ok"), (1, 2, "user", "\\"), (1, 3, "assistant", "\\\\<turn>é漢\n"),
    (2, None, None, None), (2, 5, "assistant", ""), (2, 5, "assistant", "tie"), (2, 5, "assistant", "tie"), (None, 1, "<text>", "<</turn>"), (3, 1, "assistant", "</turn" * 9),
]


@pytest.mark.parametrize("part", [chat.PART_CHARS, 5])
def test_round_trip(spark, part):
    rows = spark.createDataFrame([(*t, "k") for t in TURNS], "conv_id long, turn long, role string, text string, key string").repartition(3)
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(rows, part_chars=part)).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, r in got.items():
        own = [t for t in TURNS if t[0] == conv]
        said = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert r.n_turns == len(own) and r.turns_sha256 == digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (r.loss_chars, r.loss_sha256) == (len(said), digest(said)) and r.formatted_chars > len(said)
    assert chat.conversation_digests(rows.where("false")).count() == 0
