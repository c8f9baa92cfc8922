"""Byte-level BPE encoding by cutting texts where no token can reach across.

Two neighbouring bytes that never stand side by side inside any token of the
vocabulary can't be merged, so a text may be cut between them. Where the
second byte also begins white space after a visible character, the splitting
pattern of byte-level tokenizers starts afresh there, and the fragments encode
exactly as they would inside the whole text. Fragments repeat a lot: each
distinct one of a slice is encoded once and its ids are copied into place.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from daywatch.llm.words import Texts, as_list_array, hash_spans, pick_lists, text_slices

# How byte-level tokenizers split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def read_tokenizer(path: str) -> str:
    """The tokenizer definition in a JSON file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str):
    """A single-threaded tokenizer without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def vocabulary_bytes(definition: str) -> list[bytes]:
    """The bytes of every token by id.

    Byte-level vocabularies write a visible Latin-1 character for its own byte
    and the characters from 256 on for the other bytes, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    data = json.loads(definition)
    ids = data["model"]["vocab"] | {t["content"]: t["id"] for t in data.get("added_tokens", [])}
    out = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        out[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return out


def forced_boundaries(vocabulary: list[bytes]) -> np.ndarray:
    """For each pair of bytes, ``first * 256 + second``: true if no token has them side by side."""
    never = np.ones(1 << 16, dtype=bool)
    for token in vocabulary:
        codes = np.frombuffer(token, dtype=np.uint8).astype(np.int64)
        never[codes[:-1] * 256 + codes[1:]] = False
    return never


def find_cuts(texts: Texts, never: np.ndarray) -> np.ndarray:
    """Positions of a slice at which a fragment starts: texts' starts and safe forced boundaries."""
    data = texts.data
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 1:
        left, right = data[:-1], data[1:]
        blank = (right == 0x20) | ((right >= 0x09) & (right <= 0x0D))
        at = np.flatnonzero(blank & ((left > 0x20) & (left != 0x7F))) + 1
        at = at[never[data[at - 1].astype(np.int64) * 256 + data[at]]]
        # The character before must be visible. White space beyond ASCII has C2 as its first byte of two or E1 to E3
        # as its first of three; such characters aren't followed by a cut.
        two, three = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
        wide = data[at - 1] >= 0x80
        cut[at[~(wide & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3))))]] = True
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(cut[:-1])


class FragmentEncoder:
    """Token ids of whole texts from those of their fragments."""

    def __init__(self, definition: str):
        import tiktoken

        data = json.loads(definition)
        ranks = {token: i for i, token in enumerate(vocabulary_bytes(definition))}
        special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in data["model"]["merges"]]
        order = [data["model"]["vocab"][token] for token in merged]
        if order != sorted(order):
            raise ValueError("the vocabulary doesn't number its tokens in the order of their merges")
        self.never = forced_boundaries(list(ranks))
        self.sizes = np.array([len(token) for token in ranks], dtype=np.int64)
        for content in special:
            ranks.pop(content.encode(), None)
        self.encoding = tiktoken.Encoding("fragments", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids_of(self, fragment: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(fragment.decode(), allowed_special="all")

    def encode(self, texts: Texts) -> pa.Array:
        """One list of ids for each text."""
        starts = find_cuts(texts, self.never)
        if not len(starts):
            return as_list_array(np.empty(0, np.int32), np.zeros(len(texts), np.int64), pa.int32())
        ends = np.append(starts[1:], len(texts.data))
        edge = np.isin(starts, texts.offsets) | np.isin(ends, texts.offsets)
        _, first, kind = np.unique(hash_spans(texts.data, starts, ends), return_index=True, return_inverse=True)

        # Distinct fragments with forced boundaries on both sides still have them when put end to end.
        inner, outer = first[~edge[first]], first[edge[first]]
        ids = self.ids_of(pick_lists(texts.data, starts[inner], ends[inner] - starts[inner]).tobytes())
        token_ends = np.cumsum(self.sizes[ids])
        upto = np.searchsorted(token_ends, np.cumsum(ends[inner] - starts[inner]), "right")
        others = [self.ids_of(texts.data[a:b].tobytes()) for a, b in zip(starts[outer], ends[outer])]

        counts = np.empty(len(first), dtype=np.int64)
        begins = np.empty(len(first), dtype=np.int64)
        counts[~edge[first]] = np.diff(upto, prepend=0)
        begins[~edge[first]] = upto - np.diff(upto, prepend=0)
        sizes = np.array([len(x) for x in others], dtype=np.int64)
        counts[edge[first]] = sizes
        begins[edge[first]] = len(ids) + np.cumsum(sizes) - sizes
        tokens = pick_lists(np.concatenate([ids, *others]).astype(np.int32), begins[kind], counts[kind])
        before = np.append(0, np.cumsum(counts[kind]))
        return as_list_array(tokens, np.diff(before[np.searchsorted(starts, texts.offsets)]), pa.int32())


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column; ``tokenizer`` is a definition from ``read_tokenizer``.

    The ids are those of the tokenizers library without added special tokens.
    A special token's own text inside a document becomes that token. Null and
    empty texts have no ids.
    """

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = FragmentEncoder(tokenizer)
        for batch in batches:
            yield from map(encoder.encode, text_slices(batch))

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids, special tokens included; bytes that aren't UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary_bytes(tokenizer)
        sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        for batch in batches:
            out = []
            for row in batch:
                mine = np.asarray(row.values) if row.is_valid else np.empty(0, dtype=np.int32)
                out.append(pick_lists(data, starts[mine], sizes[mine]).tobytes().decode("utf-8", "replace"))
                if len(out) == 1000:
                    yield pa.array(out, type=pa.string())
                    out = []
            yield pa.array(out, type=pa.string())

    return texts(ids)
