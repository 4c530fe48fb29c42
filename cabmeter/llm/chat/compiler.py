"""Compile a chat template by folding constants and converting the remaining AST to nested Python closures.

Template source is never evaluated as Python. A template can only access plain strings, numbers, lists and dicts,
whose fields are looked up by key and never as attributes, and can only apply the operations allowlisted here.
``limits`` bounds their cost.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from cabmeter.llm.chat.limits import check_cost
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
    Statement,
    TemplateError,
    parse,
)


def escape(text: str) -> str:
    """Escape every ``<|``, the prefix of special tokens. ``unescape`` is the inverse."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse the ``escape`` or ``escape_line`` filter."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _look_up(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    if (
        isinstance(container, str | tuple | list)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


_OPERATIONS: dict[str, Callable] = {
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % operator.index(right),
    "~": lambda left, right: _text(left) + _text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "[]": _look_up,
    "[,]": lambda *items: items,
    "|capitalize": lambda value: _text(value).capitalize(),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|escape": lambda value: escape(_text(value)),
    "|escape_line": lambda value: escape(_text(value)).replace("\n", "\\n"),
    "|length": len,
    "|lower": lambda value: _text(value).lower(),
    "|replace": lambda value, old, new: _text(value).replace(old, new),
    "|string": _text,
    "|trim": lambda value: _text(value).strip(),
    "|upper": lambda value: _text(value).upper(),
}


def _apply_operation(symbol: str, operands: Sequence[object]) -> object:
    try:
        return _OPERATIONS[symbol](*operands)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"Can't apply {symbol}: {error}") from None


# During constant folding, each name in scope maps to a constant, or to itself if it is only known at render time.
_Bindings = dict[str, Constant | Name]


def _fold_expression(value: Expression, bindings: _Bindings) -> Expression:
    match value:
        case Name(name) if name in bindings:
            return bindings[name]
        case Name(name):
            hint = (
                "; only one loop, at the top level, may go over it"
                if value == MESSAGES
                else ""
            )
            raise TemplateError(f"{name} isn't defined here{hint}")
        case Operation(symbol, operands):
            if symbol not in _OPERATIONS:
                raise TemplateError(f"There is no filter {symbol[1:]}")
            operands = tuple(
                _fold_expression(operand, bindings) for operand in operands
            )
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    _apply_operation(symbol, [operand.value for operand in operands])
                )
            return Operation(symbol, operands)
        case Conditional(test, if_true, if_false):
            if isinstance(test := _fold_expression(test, bindings), Constant):
                return _fold_expression(
                    (if_true if test.value else if_false) or test, bindings
                )
            return Conditional(
                test,
                if_true and _fold_expression(if_true, bindings),
                if_false and _fold_expression(if_false, bindings),
            )
    return value


def _fold_statement(statement: Statement, bindings: _Bindings) -> Block:
    match statement:
        case Print(value):
            value = _fold_expression(value, bindings)
            return (
                Print(
                    Constant(_text(value.value))
                    if isinstance(value, Constant)
                    else value
                ),
            )
        case Set(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = value if isinstance(value, Constant) else Name(name)
            return (Set(name, value),)
        case If(test, body, else_body):
            if isinstance(test := _fold_expression(test, bindings), Constant):
                return fold(body if test.value else else_body, bindings)
            else_bindings = dict(bindings)
            folded = If(test, fold(body, bindings), fold(else_body, else_bindings))
            bindings.update(
                {
                    name: Name(name)
                    for name in bindings | else_bindings
                    if bindings.get(name) is not else_bindings.get(name)
                }
            )
            return (folded,)
        case For(name, values, body):
            return (
                For(
                    name,
                    _fold_expression(values, bindings),
                    fold(body, _bind_loop_variables(bindings, name)),
                ),
            )
        case Generation(body):
            return (Generation(fold(body, bindings)),)


def _bind_loop_variables(bindings: _Bindings, name: str) -> _Bindings:
    return bindings | {name: Name(name), "loop": Name("loop")}


def fold(block: Block, bindings: _Bindings) -> Block:
    """Fold constant expressions, eliminate dead branches and merge adjacent string literals."""
    folded: list[Statement] = []
    for statement in (
        result for original in block for result in _fold_statement(original, bindings)
    ):
        match folded[-1:], statement:
            case _, Print(Constant("")):
                pass
            case [Print(Constant(previous_text))], Print(Constant(text)):
                folded[-1] = Print(Constant(previous_text + text))
            case _:
                folded.append(statement)
    return tuple(folded)


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the ``(start, end)`` character offsets of generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.pieces.append(text)
        self.length += len(text)


_Scope = dict[str, object]
_Renderer = Callable[[_Scope, RenderBuffer], None]


def _compile_expression(value: Expression) -> Callable[[_Scope], object]:
    match value:
        case Constant(constant):
            return lambda scope: constant
        case Name(name):
            return lambda scope: scope.get(name)
        case Operation(symbol, operands):
            evaluators = [_compile_expression(operand) for operand in operands]
            return lambda scope: _apply_operation(
                symbol, [evaluate(scope) for evaluate in evaluators]
            )
        case Conditional(test, if_true, if_false):
            eval_test, eval_true, eval_false = (
                expr and _compile_expression(expr) for expr in (test, if_true, if_false)
            )

            def eval_conditional(scope: _Scope) -> object:
                test_value = eval_test(scope)
                eval_branch = eval_true if test_value else eval_false
                return eval_branch(scope) if eval_branch else test_value

            return eval_conditional


def _iter_loop_scopes(
    scope: _Scope, name: str, values: Sequence, offset: int, total: int
) -> Iterator[_Scope]:
    """Yield a new scope for each loop iteration, so that iterations are independent."""
    for index, value in enumerate(values, offset):
        loop = {
            "index0": index,
            "index": index + 1,
            "first": not index,
            "last": index == total - 1,
            "length": total,
        }
        yield scope | {name: value, "loop": loop}


def _compile_statement(statement: Statement) -> _Renderer:
    match statement:
        case Print(Constant(text)):
            return lambda scope, out: out.write(text)
        case Print(value):
            evaluate = _compile_expression(value)
            return lambda scope, out: out.write(_text(evaluate(scope)))
        case Set(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, out: scope.update({name: evaluate(scope)})
        case If(test, body, else_body):
            evaluate, render_body, render_else = (
                _compile_expression(test),
                _compile_block(body),
                _compile_block(else_body),
            )
            return lambda scope, out: (render_body if evaluate(scope) else render_else)(
                scope, out
            )
        case For(name, values, body):
            evaluate, render_body = _compile_expression(values), _compile_block(body)

            def render_loop(scope: _Scope, out: RenderBuffer) -> None:
                if not isinstance(items := evaluate(scope), tuple | list):
                    raise TemplateError(f"The loop over {name} needs a list")
                for loop_scope in _iter_loop_scopes(scope, name, items, 0, len(items)):
                    render_body(loop_scope, out)

            return render_loop
        case Generation(body):
            render_body = _compile_block(body)

            def render_generation(scope: _Scope, out: RenderBuffer) -> None:
                start = out.length
                prior_span_count = len(out.loss_spans)
                render_body(scope, out)
                out.loss_spans[prior_span_count:] = [(start, out.length)]

            return render_generation


def _compile_block(block: Block) -> _Renderer:
    renderers = [_compile_statement(statement) for statement in block]

    def render_block(scope: _Scope, out: RenderBuffer) -> None:
        for render in renderers:
            render(scope, out)

    return render_block


class ChatTemplate:
    """A compiled template. ``constants``, such as ``bos_token`` or ``add_generation_prompt``, are folded into it.

    A template must have exactly one top-level loop over ``messages`` and no other reference to that name, so any slice
    of a conversation can be rendered independently. Data-independent errors raise ``TemplateError`` at construction.
    """

    def __init__(self, source: str, constants: Mapping[str, object] | None = None):
        self._source = source
        self._constants = dict(constants or {})
        try:
            self._compile(parse(source))
        except RecursionError:
            raise TemplateError("The template is nested too deeply") from None

    def _compile(self, tree: Block) -> None:
        check_cost(tree, self._constants)
        loop_indices = [
            index
            for index, node in enumerate(tree)
            if isinstance(node, For) and node.values == MESSAGES
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A chat template needs just one loop over messages, at its top level"
            )
        loop_index = loop_indices[0]
        bindings = {name: Constant(value) for name, value in self._constants.items()}
        self._message_name = tree[loop_index].name
        self._opening = _compile_block(fold(tree[:loop_index], bindings))
        self._turn = _compile_block(
            fold(
                tree[loop_index].body,
                _bind_loop_variables(bindings, self._message_name),
            )
        )
        self._closing = _compile_block(fold(tree[loop_index + 1 :], bindings))

    def __reduce__(self) -> tuple:
        return ChatTemplate, (self._source, self._constants)

    def render(
        self, messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> RenderBuffer:
        """Render a slice that starts at index ``offset`` of a conversation with ``total`` messages.

        Each message has ``role`` and ``content``. Concatenating the output of consecutive slices gives the same
        result as rendering the whole conversation.
        """
        total = offset + len(messages) if total is None else total
        scope, out = dict(self._constants), RenderBuffer()
        self._opening(scope, RenderBuffer() if offset else out)
        for loop_scope in _iter_loop_scopes(
            scope, self._message_name, messages, offset, total
        ):
            self._turn(loop_scope, out)
        if offset + len(messages) == total:
            self._closing(scope, out)
        return out
