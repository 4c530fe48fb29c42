"""Reject templates that could use too much memory or CPU time on a worker.

A short template can double a string forty times or nest loops for a billion iterations. The language has no recursion,
though, so the worst-case cost per message can be derived from the AST. This static check runs once, before any
evaluation. It adds no rendering overhead and places no limit on message length.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from cabmeter.llm.chat.syntax import (
    MESSAGES,
    Block,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Operation,
    Print,
    Set,
    TemplateError,
)

# For a reference message of MESSAGE_CHARS, all computed values may total at most MAX_GROWTH times its length.
MESSAGE_CHARS = 2**14
MAX_GROWTH = 2**12

# Fixed overhead per evaluation step, in characters, on top of the size of its result.
_STEP_COST_CHARS = 256

# Maximum output characters per input character when escaping, changing case or printing a list element.
_EXPANSION_FACTORS = {
    "|escape": 2,
    "|escape_line": 2,
    "|capitalize": 3,
    "|lower": 3,
    "|upper": 3,
    "[,]": 10,
}
_SCALAR_OPERATIONS = {"==", "!=", "<", "<=", ">", ">=", "in", "not", "|length"}


class _SizeBound(NamedTuple):
    """Upper bounds on a value's printed length and on the length of the longest list it contains."""

    chars: int
    items: int = 0


_SCALAR, _LOOP = _SizeBound(20), _SizeBound(120)


def check_cost(tree: Block, constants: Mapping[str, object]) -> None:
    """Raise ``TemplateError`` if rendering one message could cost more than ``MAX_GROWTH`` allows."""
    sizes = {name: _measure_size(value) for name, value in constants.items()}
    _CostEstimator().block(
        tree, sizes | {MESSAGES.name: _SizeBound(MESSAGE_CHARS)}, passes=1
    )


def _measure_size(value: object) -> _SizeBound:
    members = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, tuple | list) else ()
    )
    return _SizeBound(
        len(str(value)),
        max([len(members), *(_measure_size(member).items for member in members)]),
    )


def _max_size(left: _SizeBound, right: _SizeBound) -> _SizeBound:
    return _SizeBound(*map(max, left, right))


def _estimate_result_size(symbol: str, operands: Sequence[_SizeBound]) -> _SizeBound:
    chars = sum(size.chars for size in operands)
    items = sum(size.items for size in operands)
    match symbol, operands:
        case "[]", [container, _]:
            return container
        case "[,]", _:
            return _SizeBound(
                _EXPANSION_FACTORS[symbol] * (chars + len(operands) + 1),
                max(items, len(operands)),
            )
        case "|replace", [text, _, replacement]:
            return _SizeBound((text.chars + 1) * (replacement.chars + 1))
    return (
        _SCALAR
        if symbol in _SCALAR_OPERATIONS
        else _SizeBound(_EXPANSION_FACTORS.get(symbol, 1) * chars, items)
    )


class _CostEstimator:
    """Sums the sizes of all values a template may compute, weighted by the maximum iterations of enclosing loops."""

    def __init__(self) -> None:
        self._left = MAX_GROWTH * MESSAGE_CHARS

    def _charge(self, chars: int, passes: int) -> None:
        self._left -= passes * (chars + _STEP_COST_CHARS)
        if self._left < 0:
            raise TemplateError(
                "The template could take too much memory or time for a single message"
            )

    def value(
        self, expr: Expression, sizes: dict[str, _SizeBound], passes: int
    ) -> _SizeBound:
        match expr:
            case Constant(constant):
                size = _measure_size(constant)
            case Name(name):
                size = sizes.get(name, _SCALAR)
            case Operation(symbol, operands):
                size = _estimate_result_size(
                    symbol, [self.value(operand, sizes, passes) for operand in operands]
                )
            case Conditional(test, if_true, if_false):
                test_size = self.value(test, sizes, passes)
                size = _max_size(
                    *(
                        self.value(branch, sizes, passes) if branch else test_size
                        for branch in (if_true, if_false)
                    )
                )
        self._charge(size.chars, passes)
        return size

    def block(self, block: Block, sizes: dict[str, _SizeBound], passes: int) -> None:
        self._charge(0, passes)
        for statement in block:
            match statement:
                case Print(expr):
                    self.value(expr, sizes, passes)
                case Set(name, expr):
                    sizes[name] = self.value(expr, sizes, passes)
                case If(test, body, else_body):
                    self.value(test, sizes, passes)
                    else_sizes = dict(sizes)
                    self.block(body, sizes, passes)
                    self.block(else_body, else_sizes, passes)
                    sizes.update(
                        {
                            name: _max_size(size, sizes.get(name, size))
                            for name, size in else_sizes.items()
                        }
                    )
                case For(name, values, body):
                    list_size = self.value(values, sizes, passes)
                    self.block(
                        body,
                        sizes | {name: list_size, "loop": _LOOP},
                        passes * max(list_size.items, 1),
                    )
                case Generation(body):
                    self.block(body, sizes, passes)
