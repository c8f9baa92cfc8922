"""Format conversations for training, with a loss mask aligned to token offsets.

A conversation is rendered as one text in which control strings mark every
turn. The text is encoded once, with the offsets of its tokens, and the spans
of the trained turns are matched with the token spans by binary search. The
control strings are special tokens, so no token reaches over the edge of a
turn. Control strings inside the turns' own texts are escaped with a
backslash, which ``unescape`` takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.llm.bpe import load_tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What follows the first character (and any backslashes) of the control strings that chat templates use:
# <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_MARKED = r"(?:(?<=<)|(?<=\[))"
_REST = r"(?=\||/?s>|</?SYS>>|/?INST\])"
_ESCAPE = _MARKED + r"(\\*+)" + _REST
_UNESCAPE = _MARKED + r"\\(\\*+)" + _REST
_TURNS = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"

TOKENS_TYPE = "struct<input_ids:array<int>,loss_mask:array<boolean>,loss_spans:array<struct<start:int,end:int>>>"


def escape(text: Column) -> Column:
    """The text with one backslash more inside everything that reads like a control string."""
    return F.regexp_replace(text, _ESCAPE, r"\\$1")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    return F.regexp_replace(text, _UNESCAPE, "$1")


def render(conversations: DataFrame) -> DataFrame:
    """One row ``conv_id, formatted`` for each conversation, its turns in order.

    Rows of the same turn number all stay, ordered by role and text; a null
    role or text is empty; rows without a conv_id form one conversation.
    """
    clean = conversations.select(
        "conv_id",
        "turn",
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    joined = F.transform(turns, lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    return clean.groupBy("conv_id").agg(F.array_join(joined, "").alias("formatted"))


def turns(formatted: Column) -> Column:
    """The turns read back from a formatted conversation: an array of ``(role, text)``."""
    return F.arrays_zip(
        F.transform(F.regexp_extract_all(formatted, F.lit(_TURNS), F.lit(1)), unescape).alias("role"),
        F.transform(F.regexp_extract_all(formatted, F.lit(_TURNS), F.lit(2)), unescape).alias("text"),
    )


def trained_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First and last-plus-one token of each span, from sorted token starts and ends; empty spans have none."""
    found = []
    for start, end in spans:
        if end > start:
            found.append((int(np.searchsorted(ends, start, "right")), int(np.searchsorted(starts, end, "left"))))
    return found


def encode_turns(definition: str, trained_roles: tuple[str, ...] = ("assistant",)):
    """A column function from formatted text to token ids, loss mask and the character spans under the mask."""
    pattern = re.compile(_TURNS)

    @F.arrow_udf(TOKENS_TYPE)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(definition)
        tokenizer.add_special_tokens([TURN, TEXT, END])
        for batch in batches:
            rows = []
            for formatted in batch.to_pylist():
                encoded = tokenizer.encode(formatted or "", add_special_tokens=False)
                offsets = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2)
                spans = [m.span(2) for m in pattern.finditer(formatted or "") if m[1] in trained_roles]
                mask = np.zeros(len(offsets), dtype=bool)
                under = []
                for first, last in trained_tokens(offsets[:, 0], offsets[:, 1], spans):
                    mask[first:last] = True
                    under.append({"start": int(offsets[first, 0]), "end": int(offsets[last - 1, 1])})
                rows.append({"input_ids": encoded.ids, "loss_mask": mask.tolist(), "loss_spans": under})
            yield pa.array(rows, type=_TOKENS)

    return encode


_TOKENS = pa.struct(
    [
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def format_conversations(
    conversations: DataFrame, tokenizer: str, trained_roles: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """``conv_id, formatted, input_ids, loss_mask, loss_spans`` for each conversation.

    ``tokenizer`` is a definition from ``bpe.read_tokenizer``. The mask is true for tokens of turns whose role is in ``trained_roles``;
    the spans are the characters of ``formatted`` under it, one for each such
    turn that has text. An empty table gives no rows; other columns of the
    input are not used.
    """
    encoded = render(conversations).withColumn("_t", encode_turns(tokenizer, trained_roles)("formatted"))
    return encoded.select("conv_id", "formatted", "_t.*")


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped turn by turn."""
    texts = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(texts, "")
