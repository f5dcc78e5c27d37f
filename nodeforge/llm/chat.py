"""Chat records of many layouts, as one text format with a loss mask.

Records come as JSON objects: prompts with completions, instructions with
outputs, lists of messages.  The paths of a record's fields, hashed, are its
schema fingerprint.  A table from fingerprints to declarative mappings says
where the turns are, so a new layout is a new entry and no new code.  The
turns are then written with marks around them; strings in a text that look
like marks are escaped, and reading the format gives every text back.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Marks of this format and of others that a model may know.
CONTROL = (
    TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|startoftext|>",
    "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
)
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)
LOSS_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where a record's turns are.

    ``turns`` lists (role, field) in order; an ``optional`` field may be
    missing, and gives no turn if it is empty.  A field after ``joined`` is
    appended to the turn before it.  With ``items``, the turns are the entries
    of that list, whose ``role`` and ``text`` fields are named.
    """

    name: str
    turns: tuple[tuple[str, str], ...] = ()
    optional: frozenset[str] = frozenset()
    joined: frozenset[str] = frozenset()
    items: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def schemas(self) -> Iterator[set[str]]:
        """Every set of field paths that this layout can have."""
        if self.items:
            yield {self.items}  # an empty list
            yield {self.items, f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}
        else:
            needed = {path for _, path in self.turns} - self.optional
            for n in range(len(self.optional) + 1):
                yield from (needed | set(more) for more in itertools.combinations(sorted(self.optional), n))

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.items:
            found = [(_plain(x.get(self.role)), _plain(x.get(self.text))) for x in record[self.items] or ()]
            return [(self.roles.get(role, role), text) for role, text in found]
        out: list[tuple[str, str]] = []
        for role, path in self.turns:
            text = _plain(record.get(path))
            if path in self.optional and not text:
                continue
            if path in self.joined and out:
                out[-1] = (out[-1][0], f"{out[-1][1]}\n\n{text}")
            else:
                out.append((role, text))
        return out


LAYOUTS = (
    Layout("messages", items="messages", role="role", text="content"),
    Layout("conversations", items="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "completion")), frozenset({"system"})),
    Layout("response", (("system", "system"), ("user", "prompt"), ("assistant", "response")), frozenset({"system"})),
    Layout("instruction", (("user", "instruction"), ("user", "input"), ("assistant", "output")), frozenset({"input"}), frozenset({"input"})),
    Layout("question", (("user", "question"), ("assistant", "answer"))),
)


def _plain(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all fields of a JSON value; entries of a list share theirs."""
    if isinstance(value, dict):
        return set().union(*({p, *field_paths(v, p)} for k, v in value.items() for p in [f"{path}.{k}".lstrip(".")]))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return set()


def fingerprint(paths: set[str]) -> str:
    """The same for records with the same fields, in any order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def mappings(layouts=LAYOUTS) -> dict[str, Layout]:
    return {fingerprint(paths): layout for layout in layouts for paths in layout.schemas()}


def escape(text: str) -> str:
    """``text`` without any control string: a backslash breaks each one, and backslashes are doubled."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of it that count in the loss."""
    parts, loss, size = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LOSS_ROLE:
            loss.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


FORMATTED = "schema string, layout string, formatted string, loss array<struct<start: long, end: long>>"


def format_chat(record: Column | str, layouts=LAYOUTS) -> Column:
    """For each JSON record: schema (its fingerprint), layout, formatted, loss.

    ``loss`` holds the (start, end) of the assistant's texts in ``formatted``.
    A record of unknown schema keeps its fingerprint and has a null layout and
    text; one that is null or no JSON object has nulls only.  Null texts and
    roles count as empty.
    """
    known = mappings(layouts)

    @F.pandas_udf(FORMATTED)
    def write(records: pd.Series) -> pd.DataFrame:
        rows = []
        for text in records:
            try:
                value = json.loads(text or "null")
            except ValueError:
                value = None
            if not isinstance(value, dict):
                rows.append((None, None, None, None))
                continue
            schema = fingerprint(field_paths(value))
            layout = known.get(schema)
            rows.append((schema, layout.name, *render(layout.read(value))) if layout else (schema, None, None, None))
        return pd.DataFrame(rows, columns=["schema", "layout", "formatted", "loss"])

    return write(record)


def read_chat(formatted: Column | str, loss: Column | str) -> Column:
    """What formatted conversations hold: turns (role, text), and learned, all text under the loss mask."""

    @F.pandas_udf("turns array<struct<role: string, text: string>>, learned string")
    def read(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(texts, masks, strict=True):
            spans = [] if mask is None else [(s["start"], s["end"]) for s in mask]
            rows.append((parse(text or ""), "".join(unescape(text[a:b]) for a, b in spans)))
        return pd.DataFrame(rows, columns=["turns", "learned"])

    return read(formatted, loss)


def chat_digests(records: DataFrame) -> DataFrame:
    """Format ``records`` (conv_id, record) and sum up each conversation, as read back from its formatted text."""
    written = records.select("conv_id", format_chat("record").alias("_w")).select("conv_id", "_w.*")
    read = written.select("*", read_chat("formatted", "loss").alias("_r"))
    turns = F.array_join(F.transform("_r.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_r.turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("_r.learned").cast("long").alias("loss_chars"), F.sha2("_r.learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "schema", "layout",
    )
