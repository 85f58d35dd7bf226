"""Chat formatting: records of many layouts become canonical turns, then one marked-up text.

The nested field names of a record, hashed, are its fingerprint.  It selects a
declarative mapping from that layout to turns of a role and a text.  Typed
tables have one fingerprint, taken from their schema; JSON lines have one each.

Every turn is written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Control strings inside texts are escaped, so
a text can neither open nor close a turn, and reading back gives the same text.
Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"

# Layout of a record, its fields in alphabetical order, to its turns.  A list of
# (role, field) pairs, or the list field with the names of its role and text.
LAYOUTS: dict[str, list[tuple[str, str]] | tuple[str, str, str]] = {
    "OBJECT<prompt, response>": [("user", "prompt"), ("assistant", "response")],
    "OBJECT<completion, prompt>": [("user", "prompt"), ("assistant", "completion")],
    "OBJECT<answer, question>": [("user", "question"), ("assistant", "answer")],
    "OBJECT<instruction, output>": [("user", "instruction"), ("assistant", "output")],
    "OBJECT<input, instruction, output>": [("system", "instruction"), ("user", "input"), ("assistant", "output")],
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": ("messages", "role", "content"),
    "OBJECT<messages: ARRAY<OBJECT<role, text>>>": ("messages", "role", "text"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": ("conversations", "from", "value"),
}
# Other names in use for the three roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}


def fingerprint(layout: str) -> str:
    return hashlib.sha256(layout.encode()).hexdigest()


def layout_of(kind: T.DataType) -> str:
    """The nested field names of a type, without the types of single values."""
    if isinstance(kind, T.StructType):
        fields = sorted(kind.fields, key=lambda f: f.name)
        inner = [(f.name, layout_of(f.dataType)) for f in fields]
        return "OBJECT<" + ", ".join(f"{name}: {x}" if x else name for name, x in inner) + ">"
    if isinstance(kind, T.ArrayType):
        return f"ARRAY<{layout_of(kind.elementType)}>"
    return ""


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _canonical(role: Column) -> Column:
    return reduce(lambda rest, name: F.when(role == name, ROLES[name]).otherwise(rest), ROLES, role)


def _turns_of_messages(messages: Column, role: str, text: str) -> Column:
    return F.transform(messages, lambda m: _turn(_canonical(m[role]), m[text]))


def turns_of_table(df: DataFrame, fields: list[str], output: str = "turns") -> DataFrame:
    """Add the canonical turns of each row of a typed table whose record is ``fields``.

    Null texts and roles become empty, a null message list gives null turns.
    Other columns stay; one already named ``output`` is replaced.  A layout
    without a mapping is an error.
    """
    record = T.StructType([df.schema[f] for f in fields])
    by_print = {fingerprint(layout): mapping for layout, mapping in LAYOUTS.items()}
    mapping = by_print.get(fingerprint(layout_of(record)))
    if mapping is None:
        raise ValueError(f"no mapping for records of {layout_of(record)}")
    if isinstance(mapping, tuple):
        items, role, text = mapping
        turns = _turns_of_messages(df[items], role, text)
    else:
        turns = F.array(*[_turn(F.lit(role), df[field]) for role, field in mapping])
    return df.withColumn(output, turns)


def turns_of_json(df: DataFrame, column: str, output: str = "turns") -> DataFrame:
    """Add the canonical turns of JSON records whose layouts differ from row to row.

    Null, unreadable and unmapped records get null turns, so they can be
    counted.  A column already named ``output`` is replaced.
    """
    record = F.try_parse_json(F.col(column))
    names = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\(\d+,\s*\d+\))?", "")
    mark, turns = F.sha2(names, 256), F.lit(None).cast(TURNS)
    for layout, mapping in LAYOUTS.items():
        if isinstance(mapping, tuple):
            items, role, text = mapping
            messages = F.variant_get(record, f"$.{items}", f"array<struct<`{role}`:string,`{text}`:string>>")
            found = _turns_of_messages(messages, role, text)
        else:
            found = F.array(*[_turn(F.lit(r), F.variant_get(record, f"$.{f}", "string")) for r, f in mapping])
        turns = F.when(mark == fingerprint(layout), found).otherwise(turns)
    return df.withColumn(output, turns)


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def format_turns(turns: Column) -> Column:
    """Each turn's marked-up text, with the range of it that counts for the loss.

    The range, in code points and with its end exclusive, covers the text of
    an assistant turn without markers and is empty for other turns.
    """

    def block(turn: Column) -> Column:
        role = F.replace(_escape(turn["role"]), F.lit("\n"), F.lit("&#10;"))
        text = _escape(turn["text"])
        start = F.length(role) + len(START) + 1
        return F.struct(
            F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END)).alias("text"),
            start.alias("loss_start"),
            F.when(turn["role"] == "assistant", start + F.length(text)).otherwise(start).alias("loss_end"),
        )

    return F.transform(turns, block)


def joined(blocks: Column) -> Column:
    """The whole conversation as one text."""
    return F.array_join(F.transform(blocks, lambda b: b["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as they were before formatting."""

    def turn(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = F.replace(F.substring(header, F.lit(len(START) + 1), F.length(header)), F.lit("&#10;"), F.lit("\n"))
        body = F.substring(block, F.length(header) + 2, F.length(block))
        return F.struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    blocks = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn)


def loss_text(blocks: Column) -> Column:
    """All text that counts for the loss, in order and unescaped."""
    parts = F.transform(
        blocks, lambda b: _unescape(F.substring(b["text"], b["loss_start"] + 1, b["loss_end"] - b["loss_start"]))
    )
    return F.array_join(parts, "")
