"""Format conversations of any known layout as training text with a loss mask.

Datasets store the same exchange in different shapes: a list of messages, a prompt with its answer,
an instruction with an input, a row per turn. The field paths of a record, nested ones included, are
hashed to a fingerprint, and the fingerprint selects a declared mapping from fields to turns.

The template marks turns with ``### role: `` and ``</turn>``. Inside roles and texts the characters
that these marks need are escaped, so no text can open or close a turn and reading back gives the
exact conversation. The mask holds the place of each assistant text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAUGHT = "assistant"
# Field paths of a layout (``[]`` for the elements of a list), and how its records become turns:
# either a list with the fields for role and text, or fixed roles with the fields they say.
LAYOUTS = (
    ({"messages[].role", "messages[].content"}, ("messages", "role", "content")),
    ({"messages[].role", "messages[].text"}, ("messages", "role", "text")),
    ({"conversations[].from", "conversations[].value"}, ("conversations", "from", "value")),
    ({"prompt", "completion"}, (("user", ("prompt",)), ("assistant", ("completion",)))),
    ({"prompt", "response"}, (("user", ("prompt",)), ("assistant", ("response",)))),
    ({"system", "prompt", "response"}, (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    ({"system", "prompt", "completion"}, (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
    ({"question", "answer"}, (("user", ("question",)), ("assistant", ("answer",)))),
    ({"instruction", "output"}, (("user", ("instruction",)), ("assistant", ("output",)))),
    ({"instruction", "input", "output"}, (("user", ("instruction", "input")), ("assistant", ("output",)))),
)
# What layouts with a sender call the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))
FORMATTED = "id bigint, n_turns bigint, formatted string, mask array<struct<start:bigint,end:bigint>>"


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields of a JSON value; a list counts as its elements."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS}
KNOWN = frozenset().union(*(paths for paths, _ in LAYOUTS))


def turns_of(record: dict) -> list[tuple[str, str]]:
    """Role and text of each turn. Fields that no layout names are metadata and don't count. An empty
    list of messages has no turns."""
    if [] in (record.get("messages"), record.get("conversations")):
        return []
    mapping = MAPPINGS.get(fingerprint(field_paths(record) & KNOWN))
    if mapping is None:
        raise ValueError(f"no layout has the fields {sorted(field_paths(record))}")
    text = lambda value: "" if value is None else str(value)
    if isinstance(mapping[0], str):
        items, role, said = mapping
        names = ROLES if role == "from" else {}
        return [(names.get(text(m.get(role)), text(m.get(role))), text(m.get(said))) for m in record[items]]
    return [(role, "\n".join(text(record[f]) for f in fields if record[f])) for role, fields in mapping]


def escaped(text: str) -> str:
    for plain, code in ESCAPES:
        text = text.replace(plain, code)
    return text


def unescaped(text: str) -> str:
    for plain, code in reversed(ESCAPES):
        text = text.replace(code, plain)
    return text


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The template's text, and start and end of each assistant text in it."""
    parts: list[str] = []
    mask, at = [], 0
    for role, text in turns:
        head, body = f"### {escaped(role)}: ", escaped(text)
        if role == TAUGHT:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), mask


def read_back(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    pairs = (turn.removeprefix("### ").split(": ", 1) for turn in text.split("</turn>\n")[:-1])
    return [(unescaped(role), unescaped(said)) for role, said in pairs]


def format_records(records: DataFrame) -> DataFrame:
    """``id``, ``n_turns``, ``formatted`` and ``mask`` (spans in characters, end exclusive) for every
    row of ``records`` (``id``, ``record``: a JSON object in one of the LAYOUTS). Null fields are
    empty text; a null record has no turns; an unknown layout is an error that names its fields."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, record in zip(batch.column("id").to_pylist(), batch.column("record"), strict=True):
                turns = turns_of(json.loads(record.as_py())) if record.is_valid else []
                text, mask = formatted(turns)
                rows.append({"id": i, "n_turns": len(turns), "formatted": text, "mask": mask})
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("mask", pa.list_(span))]))

    return records.select("id", "record").mapInArrow(convert, FORMATTED)


def conversation_records(turns: DataFrame) -> DataFrame:
    """Conversations stored as a row per turn (``conv_id``, ``turn``, ``role``, ``text``) as records
    with a list of messages, in the order of ``turn``, null first; equal turns go by role and text.
    """
    message = F.struct("role", F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", message.alias("message"))))
    messages = turns.groupBy(F.col("conv_id").alias("id")).agg(F.transform(ordered, lambda x: x["message"]).alias("messages"))
    return messages.select("id", F.to_json(F.struct("messages"), {"ignoreNullFields": "false"}).alias("record"))


def digests(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations as they read back: of all turns, and of the text under the
    mask alone."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_back(text)
                taught = "".join(unescaped(text[m["start"]:m["end"]]) for m in row["mask"])
                rows.append((row["id"], len(turns), hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest(),
                             len(taught), hashlib.sha256(taught.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                  "loss_sha256 string, formatted_chars bigint")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations given as a row per turn and describe each by digests of what reads back."""
    return digests(format_records(conversation_records(turns)))
