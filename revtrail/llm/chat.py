"""Chat turns with typed content parts, formatted for training, and read back.

A turn's parts are text, images, audio and documents. A visitor turns them
into one string: text stands for itself, any other part is an ordered
placeholder whose attachment and number of tokens are recorded. Strings that
steer a model are broken up inside texts, reversibly, so no text can pose as
a turn or a placeholder. Each turn is formatted on its own, so conversations
of any length need no memory beyond a batch of turns.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Strings that common chat models take as control tokens.
CONTROLS = (TURN, BODY, END, *PLACEHOLDERS.values(), "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
ESCAPE = "\\"
TO_ESCAPE = re.compile(r"\\|(?=" + "|".join(map(re.escape, CONTROLS)) + r").", re.DOTALL)
ESCAPED = re.compile(r"\\(\\?)")
LAYOUT = re.compile(re.escape(TURN) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TRAINED_ROLE = "assistant"
# Tokens of an image patch (square pixels), a second of audio and a page of a document.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 1500


def escape(text: str) -> str:
    """The text with a backslash after the first character of each control string, and backslashes doubled."""
    return TO_ESCAPE.sub(lambda m: m[0] + ESCAPE, text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Writes the parts of one turn in order and keeps what they refer to."""

    def __init__(self) -> None:
        self.written: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """Dispatch on the part's kind; an unknown or null kind counts as text."""
        getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.written.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / PATCH) * math.ceil((part["height"] or 0) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * PER_PAGE)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"position": len(self.attachments), "kind": part["kind"], "ref": part["ref"], "tokens": max(1, tokens)})
        self.written.append(PLACEHOLDERS[part["kind"]])


def format_turn(role: str | None, parts: list[dict]) -> dict:
    """The turn as a string, the span of it under the loss mask, and its attachments."""
    visitor = PartVisitor()
    for part in parts:
        visitor.visit(part)
    body = "".join(visitor.written)
    head = TURN + escape(role or "") + BODY
    start = len(head) if role == TRAINED_ROLE else 0
    return {
        "formatted": head + body + END,
        "loss_start": start,
        "loss_stop": start + len(body) if role == TRAINED_ROLE else 0,
        "attachments": visitor.attachments,
        "attached_tokens": sum(a["tokens"] for a in visitor.attachments),
    }


def format_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, formatted, loss_start, loss_stop, attachments and attached_tokens for every turn.

    `turns` has conv_id, turn, role and parts (an array of `PART`). Null roles
    and texts are empty; null parts are left out. loss_start and loss_stop
    bound the characters to learn from, both 0 where there are none. Repeated
    rows stay; other columns are not read.
    """

    @F.pandas_udf(
        "formatted string, loss_start int, loss_stop int, attachments array<struct<position:int,kind:string,ref:string,tokens:long>>, attached_tokens long"
    )
    def formatted(role: pd.Series, parts: pd.Series) -> pd.DataFrame:
        rows = [format_turn(r, [p for p in (own if own is not None else ()) if p is not None]) for r, own in zip(role, parts)]
        return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_stop", "attachments", "attached_tokens"])

    return turns.select("conv_id", "turn", formatted("role", "parts").alias("made")).select("conv_id", "turn", "made.*")


def text_parts(conversations: DataFrame) -> DataFrame:
    """Turns with a plain text column as turns with one text part each."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"), *(F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")))
    return conversations.select("conv_id", "turn", "role", F.array(part.cast(PART)).alias("parts"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, for checking a written corpus.

    conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per
    turn), loss_chars and loss_sha256 (of all text under the loss mask), and
    formatted_chars. Turns come by number, null first, then by their string.
    Placeholders read as themselves. Conversations without an id are one.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, None

        def told() -> dict:
            return {"name": name, "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2], "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}

        for batch in batches:
            rows = []
            for own, text, start, stop in zip(batch["name"], batch["formatted"], batch["loss_start"], batch["loss_stop"]):
                if state is None or own != name:
                    rows += [told()] if state else []
                    name, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in LAYOUT.findall(text):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                learned = unescape(text[start:stop])
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            if rows:
                yield pd.DataFrame(rows)
        if state:
            yield pd.DataFrame([told()])

    named = formatted.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("name"), "turn", "formatted", "loss_start", "loss_stop")
    told = named.repartition("name").sortWithinPartitions("name", "turn", "formatted").drop("turn").mapInPandas(
        read, "name string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return told.select(F.when(F.col("name") != "", F.col("name")).cast(formatted.schema["conv_id"].dataType).alias("conv_id"), *told.columns[1:])
