"""Chat formatting with shared prefixes.

Conversations that begin with the same turns are merged into a prefix tree, and
each shared turn is written once.  Conversations are range-partitioned and
sorted by their turns, so that reading them in order is a depth-first walk over
the tree; a task only keeps the path to the last conversation.  The walk is cut
into packs of bounded length, and a path that goes on in the next pack is repeated there.

Each token carries its position within its own conversation, and each segment
the token ranges of its ancestors.  A token attends to those ranges and to the
earlier tokens of its own segment, which is what it would see if its
conversation stood alone.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
RANKS = "byte_bpe_50k.tiktoken"
#: Split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACK_TOKENS = 16_384
PACK_CONVERSATIONS = 4_096

_SEGMENT = "struct<start: int, end: int, position: int, loss: boolean, ancestors: array<int>>"
PACKS = f"tokens array<int>, positions array<int>, segments array<{_SEGMENT}>, conversations array<struct<id: bigint, path: array<int>>>"


def escape(text: str) -> str:
    """Put a backslash into every ``<|`` so that no text can hold a control string; ``unescape`` takes it out."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _header(role: str) -> str:
    return escape(role.replace("\\", r"\\").replace("\n", r"\n")) + "\n"


def _role(header: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header[:-1]))


_coders: dict[str, tiktoken.Encoding] = {}


class ChatTokenizer:
    """Byte-level BPE from a rank file, with one id of its own for each control string."""

    def __init__(self, rank_path: str):
        with open(rank_path, "rb") as file:
            self.content = file.read()
        self.name = hashlib.sha256(self.content).hexdigest()

    @property
    def coder(self) -> tiktoken.Encoding:
        if self.name not in _coders:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.content.splitlines())}
            _coders[self.name] = tiktoken.Encoding(self.name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={START: len(ranks) + 1, END: len(ranks) + 2})
        return _coders[self.name]

    def turn(self, role: str, text: str) -> list[tuple[list[int], bool]]:
        """Segments of one turn, each with whether it is learned: header, text, end."""
        encode, special = self.coder.encode_ordinary, self.coder.encode_single_token
        return [([special(START), *encode(_header(role))], False), (encode(escape(text)), role == LEARNED_ROLE), ([special(END), *encode("\n")], False)]


class _Pack:
    """Tokens of a part of the tree, and the path to the last conversation."""

    def __init__(self):
        self.tokens, self.positions, self.segments, self.conversations = [], [], [], []
        self.path: list[tuple[tuple[str, str], list[int]]] = []

    def add(self, number: int, turns: list[tuple[str, str]], tokenizer: ChatTokenizer) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            own = []
            for tokens, loss in tokenizer.turn(role, text):
                above = [i for _, parts in self.path for i in parts] + own
                position = sum(self.segments[i]["end"] - self.segments[i]["start"] for i in above)
                own.append(len(self.segments))
                start = len(self.tokens)
                self.segments.append({"start": start, "end": start + len(tokens), "position": position, "loss": loss, "ancestors": self._ranges(above)})
                self.tokens += tokens
                self.positions += range(position, position + len(tokens))
            self.path.append(((role, text), own))
        self.conversations.append({"id": number, "path": [i for _, parts in self.path for i in parts]})

    def _ranges(self, segments: list[int]) -> list[int]:
        """Token ranges of segments as start, end, start, end, ...; adjoining ones are joined."""
        out: list[int] = []
        for i in segments:
            start, end = self.segments[i]["start"], self.segments[i]["end"]
            if out and out[-1] == start:
                out[-1] = end
            else:
                out += (start, end)
        return out

    def row(self) -> dict:
        return {"tokens": self.tokens, "positions": self.positions, "segments": self.segments, "conversations": self.conversations}


_ARROW_PACKS = pa.schema([
    ("tokens", pa.list_(pa.int32())),
    ("positions", pa.list_(pa.int32())),
    ("segments", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("loss", pa.bool_()), ("ancestors", pa.list_(pa.int32()))]))),
    ("conversations", pa.list_(pa.struct([("id", pa.int64()), ("path", pa.list_(pa.int32()))]))),
])


def pack_conversations(turns: DataFrame, tokenizer: ChatTokenizer, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Packs of formatted conversations: tokens, positions, segments and conversations.

    ``conversations`` gives for each id the segments that make it up, in order.
    Turns are ordered by number, then role and text; repeated rows are repeated turns.  Null roles
    and texts count as empty, and rows without id form one conversation with a null id.  A
    conversation longer than ``pack_tokens`` has a pack of its own.
    """
    ship_package(turns.sparkSession)
    shared = turns.sparkSession.sparkContext.broadcast(tokenizer)
    row = F.struct(F.col(turn_col).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    whole = turns.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    keyed = whole.withColumn("key", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "turns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = _Pack()
        for batch in batches:
            for row in batch.to_pylist():
                said = [(t["role"], t["text"]) for t in row["turns"]]
                length = sum(len(text) for _, text in said) // 4
                if pack.conversations and (len(pack.tokens) + length > pack_tokens or len(pack.conversations) >= PACK_CONVERSATIONS):
                    yield pa.RecordBatch.from_pylist([pack.row()], _ARROW_PACKS)
                    pack = _Pack()
                pack.add(row["id"], said, shared.value)
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], _ARROW_PACKS)

    return ordered.mapInArrow(run, PACKS)


def read_back(pack: dict, tokenizer: ChatTokenizer) -> Iterator[tuple[int, list[tuple[str, str]], list[str], int]]:
    """For each conversation of a pack: id, turns, texts under the loss mask, formatted length.

    Only what the last segment of a conversation attends to is read: the ranges of its ancestors and its own.
    """
    coder, segments = tokenizer.coder, pack["segments"]
    start, end = coder.encode_single_token(START), coder.encode_single_token(END)
    for conversation in pack["conversations"]:
        last = segments[conversation["path"][-1]]
        ranges = [*last["ancestors"], last["start"], last["end"]]
        tokens = [t for a, b in zip(ranges[::2], ranges[1::2], strict=True) for t in pack["tokens"][a:b]]
        turns = []
        for part in _split(tokens, start):
            said = coder.decode(part[: part.index(end)])
            header, _, text = said.partition("\n")
            turns.append((_role(f"{header}\n"), unescape(text)))
        learned = [unescape(coder.decode(pack["tokens"][s["start"] : s["end"]])) for i in conversation["path"] if (s := segments[i])["loss"]]
        yield conversation["id"], turns, learned, len(coder.decode(tokens))


def _split(tokens: list[int], mark: int) -> list[list[int]]:
    """Runs of tokens after each mark."""
    at = [i for i, t in enumerate(tokens) if t == mark] + [len(tokens)]
    return [tokens[a + 1 : b] for a, b in zip(at, at[1:], strict=False)]


def conversation_digests(packs: DataFrame, tokenizer: ChatTokenizer) -> DataFrame:
    """One row per conversation, read back from its pack: turn count, digests and lengths."""
    shared = packs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for pack in batch.to_pylist():
                for number, turns, learned, length in read_back(pack, shared.value):
                    said, loss = "".join(f"{role}\n{text}\n" for role, text in turns), "".join(learned)
                    rows.append((number, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), length))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string() if "sha" in n else pa.int64()) for i, n in enumerate(names)], names)

    return packs.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def format_conversations(turns: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Format and pack a conversation table, and report every conversation as read back from the packs."""
    tokenizer = ChatTokenizer(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return conversation_digests(pack_conversations(turns, tokenizer), tokenizer)
