"""A small template language for chat formats, compiled to closures.

A template is text with ``{{ expression }}``, ``{% for name in expression %}``,
``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}`` blocks, each closed by its
``end`` tag.  Expressions have strings, names, fields (``turn.role``), ``+``, ``==``, ``!=``,
``not``, ``and``, ``or``, brackets and filters (``turn.text | escape``).  Nothing else can be
reached from a template: a field is looked up in a mapping, never as an attribute.
Rendering yields pieces of text, each marked if it stands in a generation block, so a loop
over a stream needs no more memory than its longest piece.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Any

Piece = tuple[str, bool]
Scope = Mapping[str, Any]
Filters = Mapping[str, Callable[[str], str]]

_TAG = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.S)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template breaks the language's rules."""


@dataclass(frozen=True)
class Const:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Field:
    of: Any
    name: str


@dataclass(frozen=True)
class Call:
    """An operator or filter applied to its operands."""

    function: Callable[..., Any]
    operands: tuple


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple
    other: tuple


@dataclass(frozen=True)
class For:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _add(a: Any, b: Any) -> str:
    return _text(a) + _text(b)


def _equal(a: Any, b: Any) -> bool:
    return a == b


def _unequal(a: Any, b: Any) -> bool:
    return a != b


def _not(a: Any) -> bool:
    return not a


def _and(a: Any, b: Any) -> Any:
    return a and b


def _or(a: Any, b: Any) -> Any:
    return a or b


class _Expression:
    """Recursive descent over an expression; constant parts are folded as they are built."""

    def __init__(self, source: str, filters: Filters):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found.groups())
            at = found.end()

    def parse(self) -> Any:
        node = self._binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected end of {self.source!r}")
        return node

    def _take(self, *words: str) -> str | None:
        if self.tokens and not self.tokens[0][0] and (word := self.tokens[0][1] or self.tokens[0][2]) in words:
            self.tokens.pop(0)
            return word
        return None

    LEVELS = ({"or": _or}, {"and": _and}, {"==": _equal, "!=": _unequal}, {"+": _add})

    def _binary(self, level: int) -> Any:
        if level == len(self.LEVELS):
            return self._unary()
        node = self._binary(level + 1)
        while word := self._take(*self.LEVELS[level]):
            node = _folded(self.LEVELS[level][word], node, self._binary(level + 1))
        return node

    def _unary(self) -> Any:
        if self._take("not"):
            return _folded(_not, self._unary())
        if self._take("("):
            node = self._binary(0)
            if not self._take(")"):
                raise TemplateError(f"a bracket stays open in {self.source!r}")
        else:
            string, name, _ = self.tokens.pop(0) if self.tokens else (None, None, None)
            if string:
                node = Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), string[1:-1], flags=re.S))
            elif name:
                node = Name(name)
            else:
                raise TemplateError(f"a value is missing in {self.source!r}")
        while word := self._take(".", "|"):
            name = self.tokens.pop(0)[1] if self.tokens else None
            if not name or word == "|" and name not in self.filters:
                raise TemplateError(f"unknown name after {word!r} in {self.source!r}")
            node = Field(node, name) if word == "." else _folded(self.filters[name], _folded(_text, node))
        return node


def _folded(function: Callable[..., Any], *operands: Any) -> Any:
    if all(isinstance(x, Const) for x in operands):
        return Const(function(*(x.value for x in operands)))
    return Call(function, operands)


def parse(source: str, filters: Filters) -> tuple:
    """The template's syntax tree, with constants folded."""
    parts, at = [], 0
    for tag in _TAG.finditer(source):
        parts += [("text", source[at : tag.start()]), ("do", tag[1]) if tag[1] is not None else ("put", tag[2])]
        at = tag.end()
    parts.append(("text", source[at:]))
    parts.reverse()
    body, end = _block(parts, filters)
    if end:
        raise TemplateError(f"{end!r} closes nothing")
    return body


def _block(parts: list[tuple[str, str]], filters: Filters) -> tuple[tuple, str]:
    """The nodes up to a tag that ends or continues the block, and that tag."""
    nodes: list[Any] = []
    while parts:
        kind, source = parts.pop()
        if kind == "text":
            nodes.append(Output(Const(source)))
        elif kind == "put":
            nodes.append(Output(_folded(_text, _Expression(source, filters).parse())))
        elif source == "generation":
            nodes.append(Generation(_closed(parts, filters, "endgeneration")))
        elif found := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.*)", source, re.S):
            nodes.append(For(found[1], _Expression(found[2], filters).parse(), _closed(parts, filters, "endfor")))
        elif source.startswith("if "):
            nodes += _condition(parts, filters, source[3:])
        else:
            return _merged(nodes), source
    return _merged(nodes), ""


def _closed(parts: list, filters: Filters, want: str) -> tuple:
    body, end = _block(parts, filters)
    if end != want:
        raise TemplateError(f"{want!r} is missing, found {end!r}")
    return body


def _condition(parts: list, filters: Filters, source: str) -> tuple:
    test = _Expression(source, filters).parse()
    then, end = _block(parts, filters)
    if end.startswith("elif "):
        other = _condition(parts, filters, end[5:])
    elif end == "else":
        other = _closed(parts, filters, "endif")
    elif end == "endif":
        other = ()
    else:
        raise TemplateError(f"'endif' is missing, found {end!r}")
    if isinstance(test, Const):
        return then if test.value else other
    return (If(test, then, other),)


def _merged(nodes: list) -> tuple:
    """Neighbouring constant outputs as one, empty ones left out."""
    out: list[Any] = []
    for fixed, run in groupby(nodes, lambda n: isinstance(n, Output) and isinstance(n.value, Const)):
        if not fixed:
            out += run
        elif text := "".join(_text(n.value.value) for n in run):
            out.append(Output(Const(text)))
    return tuple(out)


def _value(node: Any) -> Callable[[Scope], Any]:
    """A closure that gives an expression's value in a scope."""
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope.get(node.name)
    if isinstance(node, Field):
        of = _value(node.of)
        return lambda scope: found.get(node.name) if isinstance(found := of(scope), Mapping) else None
    operands = [_value(x) for x in node.operands]
    return lambda scope: node.function(*(x(scope) for x in operands))


def _body(nodes: tuple, marked: bool) -> Callable[[Scope], Iterator[Piece]]:
    steps = [_step(n, marked) for n in nodes]

    def run(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return run


def _step(node: Any, marked: bool) -> Callable[[Scope], Iterator[Piece]]:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope: iter([(value(scope), marked)])
    if isinstance(node, Generation):
        return _body(node.body, True)
    if isinstance(node, If):
        test, then, other = _value(node.test), _body(node.then, marked), _body(node.other, marked)
        return lambda scope: then(scope) if test(scope) else other(scope)
    over, body = _value(node.over), _body(node.body, marked)
    return lambda scope: (piece for item in over(scope) or () for piece in body({**scope, node.name: item}))


def compile_template(source: str, filters: Filters) -> Callable[..., Iterator[Piece]]:
    """A function of the template's variables that yields (text, in a generation block)."""
    render = _body(parse(source, filters), False)
    return lambda **scope: render(scope)
