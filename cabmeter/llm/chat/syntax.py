"""Grammar and parser for the chat template language.

``{{ value }}`` outputs an expression and ``{# ... #}`` is a comment. The statements are ``{% if %}`` with ``elif`` and
``else``, ``{% for name in values %}``, ``{% set name = value %}`` and ``{% generation %}``, which marks text to include
in the training loss. A ``-`` just inside a tag delimiter strips the whitespace on that side.

Expressions are built from strings, integers, ``true``, ``false``, ``none``, lists and variables, using ``.field``,
``[key]``, ``| filter(...)``, ``+``, ``-``, ``~``, ``%``, comparisons, ``in``, ``not``, ``and``, ``or`` and
``a if test else b``. The grammar has no function calls, so a template can only run the compiler's built-in filters.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or accesses something that is not allowed."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    """An operator, lookup or filter applied to its operands."""

    symbol: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional expression. A ``None`` branch evaluates to the value of ``test``."""

    test: "Expression"
    if_true: "Expression | None"
    if_false: "Expression | None"


Expression = Constant | Name | Operation | Conditional

MESSAGES = Name("messages")


@dataclass(frozen=True)
class Print:
    value: Expression


@dataclass(frozen=True)
class Set:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    body: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class For:
    name: str
    values: Expression
    body: "Block"


@dataclass(frozen=True)
class Generation:
    body: "Block"


Statement = Print | Set | If | For | Generation
Block = tuple[Statement, ...]

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    r"(\{\{" + _TAG_BODY_PATTERN + r"\}\}|\{%" + _TAG_BODY_PATTERN + r"%\}|\{#.*?#\})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_LITERALS = {"true": True, "false": False, "none": None}
_KEYWORDS = {"if", "else", "or", "and", "not", "in", *_LITERALS}

# Operator precedence: higher values bind more tightly.
_NOT_PRECEDENCE = 4
_PRECEDENCE = {
    "if": 1,
    "or": 2,
    "and": 3,
    "+": 6,
    "-": 6,
    "~": 7,
    "%": 8,
} | dict.fromkeys(("==", "!=", "<", "<=", ">", ">=", "in", "not"), 5)


class _TagParser:
    """Parser for a single tag that consumes its tokens from left to right."""

    def __init__(self, source: str):
        self.source = source
        self.words = deque(
            _TOKEN_PATTERN.findall(source[2:-2].removeprefix("-").removesuffix("-"))
        )

    def error(self, expected: str) -> TemplateError:
        return TemplateError(f"Expected {expected} in {self.source}")

    def peek(self) -> str:
        return self.words[0] if self.words else ""

    def accept(self, token: str) -> bool:
        return self.peek() == token and bool(self.words.popleft())

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.error(f"'{token}'")

    def name(self) -> str:
        if (
            not self.peek().isidentifier()
            or self.peek() in _KEYWORDS
            or self.peek().startswith("_")
        ):
            raise self.error("a name")
        return self.words.popleft()

    def close(self) -> None:
        if self.words:
            raise self.error(f"the end of the tag before '{self.peek()}'")

    def last_value(self) -> Expression:
        expr = self.value()
        self.close()
        return expr

    def value(self, parent_precedence: int = 0) -> Expression:
        left = (
            Operation("not", (self.value(_NOT_PRECEDENCE),))
            if self.accept("not")
            else self._operand()
        )
        while (precedence := _PRECEDENCE.get(self.peek(), 0)) > parent_precedence:
            match self.words.popleft():
                case "if":
                    test = self.value(precedence)
                    left = Conditional(
                        test,
                        left,
                        self.value() if self.accept("else") else Constant(None),
                    )
                case "or":
                    left = Conditional(left, None, self.value(precedence))
                case "and":
                    left = Conditional(left, self.value(precedence), None)
                case "not":
                    self.expect("in")
                    left = Operation(
                        "not", (Operation("in", (left, self.value(precedence))),)
                    )
                case symbol:
                    left = Operation(symbol, (left, self.value(precedence)))
        return left

    def _operand(self) -> Expression:
        expr = self._atom()
        while True:
            if self.accept("."):
                expr = Operation("[]", (expr, Constant(self.name())))
            elif self.accept("["):
                expr = Operation("[]", (expr, self.value()))
                self.expect("]")
            elif self.accept("|"):
                expr = Operation(
                    f"|{self.name()}",
                    (expr, *(self._listed(")") if self.accept("(") else ())),
                )
            else:
                return expr

    def _atom(self) -> Expression:
        token = self.peek()
        if self.accept("("):
            inner = self.value()
            self.expect(")")
            return inner
        if self.accept("["):
            return Operation("[,]", self._listed("]"))
        if self.accept("-"):
            return Operation("-", (Constant(0), self._atom()))
        if token.isdecimal():
            return Constant(int(self.words.popleft()))
        if token in _LITERALS:
            return Constant(_LITERALS[self.words.popleft()])
        if len(token) > 1 and token[0] in "'\"":
            raw_text = self.words.popleft()[1:-1]
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda escape: _ESCAPES.get(escape[1], escape[1]),
                    raw_text,
                )
            )
        return Name(self.name())

    def _listed(self, end_token: str) -> tuple[Expression, ...]:
        elements = []
        while not self.accept(end_token):
            if elements:
                self.expect(",")
            elements.append(self.value())
        return tuple(elements)


def parse(source: str) -> Block:
    """Parse a template into a syntax tree. Raises ``TemplateError``, quoting the offending tag."""
    return _block(_tokenize_template(source))[0]


def _tokenize_template(source: str) -> Iterator[str | _TagParser]:
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, next_tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed := re.search(r"\{[{%#].*", text):
            raise TemplateError(f"A tag isn't closed: {unclosed[0]}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield text.rstrip() if next_tag[2:3] == "-" else text
        if next_tag and next_tag[1] != "#":
            yield _TagParser(next_tag)


def _block(
    segments: Iterator[str | _TagParser], *end_keywords: str
) -> tuple[Block, _TagParser | None]:
    """Parse until a tag starts with one of ``end_keywords``, and return the statements and that tag."""
    statements: list[Statement] = []
    for segment in segments:
        if isinstance(segment, str):
            statements.append(Print(Constant(segment)))
        elif segment.source.startswith("{{"):
            statements.append(Print(segment.last_value()))
        elif segment.peek() in end_keywords:
            return tuple(statements), segment
        else:
            statements.append(_parse_statement(segment, segments))
    if end_keywords:
        raise TemplateError(f"The template ends before its {end_keywords[-1]}")
    return tuple(statements), None


def _parse_body(segments: Iterator[str | _TagParser], end_keyword: str) -> Block:
    body, end_tag = _block(segments, end_keyword)
    end_tag.expect(end_keyword)
    end_tag.close()
    return body


def _parse_statement(
    tag: _TagParser, segments: Iterator[str | _TagParser]
) -> Statement:
    if tag.accept("if"):
        return _parse_if(tag, segments)
    if tag.accept("for"):
        name = tag.name()
        tag.expect("in")
        return For(name, tag.last_value(), _parse_body(segments, "endfor"))
    if tag.accept("set"):
        name = tag.name()
        tag.expect("=")
        return Set(name, tag.last_value())
    if tag.accept("generation"):
        tag.close()
        return Generation(_parse_body(segments, "endgeneration"))
    raise tag.error("if, for, set or generation")


def _parse_if(tag: _TagParser, segments: Iterator[str | _TagParser]) -> If:
    test = tag.last_value()
    body, end_tag = _block(segments, "elif", "else", "endif")
    if end_tag.accept("elif"):
        return If(test, body, (_parse_if(end_tag, segments),))
    has_else = end_tag.words.popleft() == "else"
    end_tag.close()
    return If(test, body, _parse_body(segments, "endif") if has_else else ())
