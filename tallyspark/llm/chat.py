"""Chat records of many layouts as training text with a loss mask.

Sources store conversations in different ways: a prompt with a response, an instruction with
an optional input and an output, or a list of messages under various names. The nested field
paths of a record are its fingerprint; a fingerprint selects a declarative mapping to turns.
Turns are then written with control strings around them, and a mask names the characters
that are learned: those of assistant texts.

Formatted text is ``<|turn|>role`` and a line break, the text, and ``<|end|>`` for each turn.
Control strings inside texts and roles are escaped so that ``read_turns`` gets them back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TURN_END = "<|turn|>", "<|end|>"
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """How records with exactly these field paths become turns.

    Either ``turns`` lists (role, path) pairs of single fields, of which absent, null or empty
    optional ones (marked with a trailing ``?``) are left out; or ``messages`` names an array
    with ``role`` and ``text`` fields. ``roles`` renames roles.
    """
    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...] = ()
    messages: str = ""
    role: str = "role"
    text: str = "content"
    roles: tuple[tuple[str, str], ...] = ()


_SPEAKERS = (("human", "user"), ("gpt", "assistant"))
LAYOUTS = (
    Layout(("completion", "prompt"), turns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("prompt", "response"), turns=(("user", "prompt"), ("assistant", "response"))),
    Layout(("prompt", "response", "system"), turns=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(("instruction", "output"), turns=(("user", "instruction"), ("assistant", "output"))),
    Layout(("input", "instruction", "output"), turns=(("user", "instruction"), ("user", "input?"), ("assistant", "output"))),
    Layout(("messages", "messages[].content", "messages[].role"), messages="messages"),
    Layout(("conversations", "conversations[].from", "conversations[].value"), messages="conversations",
           role="from", text="value", roles=_SPEAKERS),
)


def fingerprint(paths: tuple[str, ...] | Column) -> Column:
    """Hash of the sorted field paths."""
    return F.xxhash64(F.concat_ws("\n", paths if isinstance(paths, Column) else F.lit("\n".join(sorted(paths)))))


def field_paths(record: Column) -> Column:
    """Sorted paths of a JSON object's fields; ``a[].b`` are fields of objects in list a.

    A list has the fields that any of its objects has. Null if the record is not a JSON object.
    """
    keys = F.json_object_keys(record)
    none = F.array().cast("array<string>")
    value = lambda key, part: F.call_function("get_json_object", record, F.concat(F.lit("$."), key, F.lit(part)))
    # Only a list has a value at [*]; a text that looks like a list has none.
    items = lambda key: F.when(value(key, "[*]").isNotNull(), F.from_json(value(key, ""), "array<string>"))
    inside = lambda key: F.flatten(F.transform(F.coalesce(items(key), none), lambda item: F.coalesce(F.json_object_keys(item), none)))
    of_list = lambda key: F.transform(F.array_distinct(inside(key)), lambda inner: F.concat(key, F.lit("[]."), inner))
    return F.array_sort(F.concat(keys, F.flatten(F.transform(keys, of_list))))


def _turns(record: Column, layout: Layout) -> Column:
    if layout.messages:
        kind = f"struct<`{layout.messages}`:array<struct<`{layout.role}`:string,`{layout.text}`:string>>>"
        rename = F.create_map(*(F.lit(x) for pair in layout.roles for x in pair)) if layout.roles else None
        role = lambda m: F.coalesce(rename[m[layout.role]], m[layout.role]) if layout.roles else m[layout.role]
        return F.transform(F.from_json(record, kind)[layout.messages], lambda m: F.struct(
            F.coalesce(role(m), F.lit("")).alias("role"), F.coalesce(m[layout.text], F.lit("")).alias("text")))
    parsed = F.from_json(record, "struct<" + ",".join(f"`{p.rstrip('?')}`:string" for _, p in layout.turns) + ">")
    parts = F.array(*(F.struct(F.lit(role).alias("role"), F.coalesce(parsed[p.rstrip("?")], F.lit("")).alias("text"),
                               F.lit(p.endswith("?")).alias("optional")) for role, p in layout.turns))
    return F.transform(F.filter(parts, lambda t: ~t["optional"] | (t["text"] != "")), lambda t: F.struct(t["role"], t["text"]))


def to_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, record: str = "record") -> DataFrame:
    """Replace the JSON column ``record`` by ``layout`` (its fingerprint) and ``turns``.

    Null roles and texts become empty ones. Records with other fields than any layout, broken
    JSON and nulls get null turns, so that their fingerprints can be counted and mapped. Other
    columns and repeated rows stay.
    """
    known = records.withColumn("layout", fingerprint(field_paths(F.col(record))))
    turns = F.lit(None).cast(_TURNS)
    for layout in layouts:
        turns = F.when(F.col("layout") == fingerprint(layout.paths), _turns(F.col(record), layout).cast(_TURNS)).otherwise(turns)
    return known.withColumn("turns", turns).drop(record)


def _escape(text: Column) -> Column:
    """No ``<|`` is left; backslashes are doubled, so ``<\\|`` stands for nothing else."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(_escape(role), F.lit("\n"), F.lit("<\\n"))


def _unescape_role(role: Column) -> Column:
    return _unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def format_turns(conversations: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``formatted`` and ``loss_spans`` (start and end of learned characters).

    A span covers an assistant's escaped text, without control strings. No turns give an empty
    text; null turns give nulls.
    """
    part = lambda t: F.concat(F.lit(TURN), _escape_role(t["role"]), F.lit("\n"), _escape(t["text"]), F.lit(TURN_END))
    parts = F.transform("turns", lambda t: F.struct(
        part(t).alias("part"), (t["role"] == "assistant").alias("learned"), F.length(_escape(t["text"])).alias("size")))
    empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, p: Column) -> Column:
        end = done["end"] + F.length(p["part"])
        last = end - len(TURN_END)
        span = F.array(F.struct((last - p["size"]).alias("start"), last.alias("end")))
        return F.struct(end.alias("end"), F.when(p["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return (conversations.withColumn("_parts", parts)
            .withColumn("formatted", F.array_join(F.transform("_parts", lambda p: p["part"]), ""))
            .withColumn("loss_spans", F.aggregate("_parts", empty, add)["spans"]).drop("_parts", "turns"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted text."""
    parts = F.filter(F.split(F.col(formatted), r"<\|turn\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        _unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        _unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(TURN_END))).alias("text")))


def read_learned(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(spans, lambda s: _unescape(
        F.substring(F.col(formatted), s["start"] + 1, s["end"] - s["start"]))), "")
