"""Chat formatting: templates compiled to closures, and reading their output back.

A template is text with ``{{ expression }}``, ``{% for x in y %}``, ``{% if %}``
(``elif``, ``else``), ``{% generation %}`` (text that a model should learn to
write) and an ``end...`` tag for each. Expressions know strings, numbers, names,
fields (``message.role``), ``+``, comparisons and ``and``/``or``/``not``. There
are no calls and no other attributes, so a template can't reach anything but
the values it is given. It is parsed once into a tree; constant parts are
folded and neighbouring texts joined; every node becomes a Python closure.

Control strings inside roles and texts are escaped with a backslash after
their first character (and a backslash with another one), so that the output
holds control strings only where the template put them and can be read back.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]"]
TEMPLATE = ("{% for message in messages %}<s>{{ message.role }}[INST]{% if message.role == 'assistant' %}"
            "{% generation %}{{ message.text }}{% endgeneration %}{% else %}{{ message.text }}{% endif %}"
            "[/INST]</s>{% endfor %}")
PART_CHARS = 1 << 20

Closure = Callable[[dict, bool], Iterator[tuple[str, bool]]]
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_BINARY = {ast.Add: operator.add, ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt,
           ast.LtE: operator.le, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    for control in CONTROLS:
        text = text.replace(control, control[0] + "\\" + control[1:])
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def _expression(source: str) -> tuple[Callable[[dict], object], bool]:
    """A closure for an expression, and whether it is constant."""
    def build(node: ast.AST) -> tuple[Callable[[dict], object], bool]:
        if isinstance(node, ast.Constant):
            return lambda scope: node.value, True
        if isinstance(node, ast.Name):
            return lambda scope: scope[node.id], False
        if isinstance(node, ast.Attribute):
            return (lambda scope, of=build(node.value)[0]: of(scope)[node.attr]), False
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Not):
            parts, join = [build(node.operand)], operator.not_
        elif isinstance(node, ast.BoolOp):
            parts = [build(x) for x in node.values]
            join = (lambda *x: all(x)) if isinstance(node.op, ast.And) else (lambda *x: any(x))
        elif isinstance(node, ast.BinOp) and type(node.op) in _BINARY:
            parts, join = [build(node.left), build(node.right)], _BINARY[type(node.op)]
        elif isinstance(node, ast.Compare) and len(node.ops) == 1:
            parts, join = [build(node.left), build(node.comparators[0])], _BINARY[type(node.ops[0])]
        else:
            raise ValueError(f"not allowed in a template: {ast.unparse(node)}")
        closures = [p[0] for p in parts]
        if all(p[1] for p in parts):
            value = join(*(c({}) for c in closures))
            return lambda scope: value, True
        return lambda scope: join(*(c(scope) for c in closures)), False

    return build(ast.parse(source.strip(), mode="eval").body)


def parse(template: str) -> list[tuple]:
    """The syntax tree: ("text", t), ("value", e), ("for", name, e, body), ("if", [(e, body)]), ("generation", body)."""
    pieces, at = [], 0
    for m in _TAG.finditer(template):
        pieces += [("text", template[at:m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces.append(("text", template[at:]))
    place = 0

    def body(until: tuple[str, ...]) -> tuple[list[tuple], str]:
        nonlocal place
        nodes: list[tuple] = []
        while place < len(pieces):
            kind, source = pieces[place]
            place += 1
            if kind == "value":
                closure, constant = _expression(source)
                kind, source = ("text", str(closure({}))) if constant else ("value", closure)
            if kind == "text":
                if nodes and nodes[-1][0] == "text":
                    source = nodes.pop()[1] + source
                nodes += [("text", source)] if source else []
            elif kind == "value":
                nodes.append((kind, source))
            elif (word := source.split(None, 1)[0]) in until:
                return nodes, source
            elif word == "for" and (m := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", source, re.S)):
                nodes.append(("for", m[1], _expression(m[2])[0], body(("endfor",))[0]))
            elif word == "generation":
                nodes.append(("generation", body(("endgeneration",))[0]))
            elif word == "if":
                branches = []
                while not source.startswith("endif"):
                    test = _expression(source.split(None, 1)[1]) if source != "else" else (lambda scope: True, True)
                    inside, source = body(("elif", "else", "endif"))
                    if not test[1] or test[0]({}):
                        branches.append((test[0], inside))
                nodes.append(("if", branches))
            else:
                raise ValueError(f"unknown or misplaced tag: {source}")
        if until:
            raise ValueError(f"missing {' or '.join(until)}")
        return nodes, ""

    return body(())[0]


def compile_template(template: str) -> Callable[[Iterable[dict]], Iterator[tuple[str, bool]]]:
    """A function from messages to pieces of output, each marked if the model should learn it.

    Messages are read as they are needed, so a conversation of any length streams through.
    """
    def block(nodes: list[tuple]) -> Closure:
        steps = [step(*node) for node in nodes]

        def run(scope: dict, learn: bool) -> Iterator[tuple[str, bool]]:
            for s in steps:
                yield from s(scope, learn)
        return run

    def step(kind: str, *node) -> Closure:
        if kind == "text":
            return lambda scope, learn: iter([(node[0], learn)])
        if kind == "value":
            return lambda scope, learn: iter([(escape(str(node[0](scope))), learn)])
        if kind == "generation":
            inside = block(node[0])
            return lambda scope, learn: inside(scope, True)
        if kind == "if":
            branches = [(test, block(inside)) for test, inside in node[0]]
            return lambda scope, learn: next((b(scope, learn) for test, b in branches if test(scope)), iter(()))
        name, values, inside = node[0], node[1], block(node[2])

        def loop(scope: dict, learn: bool) -> Iterator[tuple[str, bool]]:
            for value in values(scope):
                yield from inside(scope | {name: value}, learn)
        return loop

    whole = block(parse(template))
    return lambda messages: whole({"messages": messages}, False)


FORMATTED = "conv_id bigint, part bigint, text string, learn array<struct<start:bigint,end:bigint>>"
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                        ("learn", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, len(batch), 1000):
            yield from batch.slice(part, 1000).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "") + 100
        if size > PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as formatted text.

    One row for each conversation, or several parts in order for a very long
    one: conv_id, part, text, and the stretches to learn in code points of the
    part. Turns go by number, then role and text, so repeated turns stay, in a
    fixed order; nulls come first and count as empty texts.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = compile_template(template)

        def parts() -> Iterator[dict]:
            for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                messages = ({"role": r["role"] or "", "text": r["text"] or ""} for r in rows)
                part, pieces, learn, size = 0, [], [], 0
                for text, wanted in compiled(messages):
                    if size > PART_CHARS:
                        yield {"conv_id": conv_id, "part": part, "text": "".join(pieces), "learn": learn}
                        part, pieces, learn, size = part + 1, [], [], 0
                    if wanted and text:
                        learn.append({"start": size, "end": size + len(text)})
                    pieces.append(text)
                    size += len(text)
                yield {"conv_id": conv_id, "part": part, "text": "".join(pieces), "learn": learn}

        yield from _batches(parts(), _FORMATTED)

    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text") \
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, FORMATTED)


TURN = re.compile(r"<s>((?:\\.|(?!\[INST\])[^\\])*)\[INST\]((?:\\.|(?!\[/INST\])[^\\])*)\[/INST\]</s>", re.S)
DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted text of each conversation says, as digests.

    n_turns and turns_sha256 cover role and text of all turns; loss_chars and
    loss_sha256 the text to learn, without escapes; formatted_chars all output.
    Expects rows as :func:`format_conversations` orders them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            for conv_id, parts in groupby(_rows(batches), key=lambda r: r["conv_id"]):
                turns, loss, rest, n, learnt, size = hashlib.sha256(), hashlib.sha256(), "", 0, 0, 0
                for part in parts:
                    size += len(part["text"])
                    for span in part["learn"]:
                        text = unescape(part["text"][span["start"]:span["end"]])
                        learnt += len(text)
                        loss.update(text.encode())
                    text, at = rest + part["text"], 0
                    while m := TURN.match(text, at):
                        turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                        n, at = n + 1, m.end()
                    rest = text[at:]
                if rest:
                    raise ValueError(f"conversation {conv_id} can't be read back")
                yield {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": learnt,
                       "loss_sha256": loss.hexdigest(), "formatted_chars": size}

        yield from _batches(conversations(), _DIGESTS)

    return formatted.mapInArrow(digest, DIGESTS)
