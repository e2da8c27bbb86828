"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair encoding takes merges from an agenda in order of rank.  With dropout,
a merge is skipped when a keyed hash of the seed, the word, the merge and its
place falls below the dropout rate, so that one text has many segmentations,
each of them reproducible.  The n-th occurrence of a word in a text uses the n-th
variant of its key, so repeated words are also cut in several ways.  Every segmentation decodes to
the same text: characters without a piece, and the character that stands for a
blank in piece files, are written as bytes.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import utf8
from tessera.session import ship_package, table_path

DROPOUT = 0.1
SEED = 17
#: A power of 2.
VARIANTS = 8
#: Words whose segmentations a task remembers.
REMEMBERED = 100_000
#: Characters of text whose new words are segmented together.
TOGETHER = 1_000_000
#: Longest word that is segmented together with others, and how many such words at a time.
SHORT = 32
WORDS = 8192
MODEL = "piece_bpe_32k.model"

_CHUNKS = re.compile(r" *[^ \n]+|\n| +")
_WORD = 2**64 - 1
_NONE = 2**31 - 1


class PieceCoder:
    """Encoder and decoder for the vocabulary of a SentencePiece BPE model with byte pieces."""

    def __init__(self, model_path: str, dropout: float = DROPOUT, seed: int = SEED):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}
        self.texts: list[bytes] = []
        byte_ids = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.texts.append(b"")
            else:
                text = piece.replace("\u2581", " ")
                if "\n" in text or " " in text.lstrip(" "):
                    raise ValueError(f"piece {i} crosses a blank or a line end")
                self.ids[text], self.ranks[text] = i, -model.get_score(i)
                self.texts.append(text.encode())
        if len(byte_ids) < 256:
            raise ValueError("the model has no byte pieces, so some texts would not decode")
        self.bytes = [byte_ids[i] for i in range(256)]
        self.limit, self.seed = int(dropout * 2**32), seed
        self._tabulate()
        self._forget()

    def _tabulate(self) -> None:
        """Arrays for merging many words at once.

        Pieces are numbered in order of rank here, so that the least number is the next merge.
        """
        order = sorted(self.ids, key=self.ranks.__getitem__)
        number = {text: i for i, text in enumerate(order)}
        self.piece_ids = np.array([self.ids[text] for text in order], dtype=np.int32)
        self.piece_ranks = np.array([int(self.ranks[text]) for text in order], dtype=np.int64).astype(np.uint64)
        self.letters = {text for text in order if len(text) == 1}
        self.characters = np.full(0x110000, _NONE, dtype=np.int32)
        self.characters[[ord(text) for text in self.letters]] = [number[text] for text in self.letters]
        cuts = ((number.get(text[:cut]), number.get(text[cut:]), i) for i, text in enumerate(order) for cut in range(1, len(text)))
        pairs = sorted((left * len(order) + right, i) for left, right, i in cuts if left is not None and right is not None)
        self.pair_keys = np.array([k for k, _ in pairs] + [2**62], dtype=np.int64)
        self.pair_pieces = np.array([i for _, i in pairs] + [_NONE], dtype=np.int32)

    def _forget(self) -> None:
        self.known: list[dict[str, bytes]] = [{} for _ in range(VARIANTS)]
        self.room = REMEMBERED

    def segment(self, word: str, variant: int = 0) -> list[int]:
        """Piece ids of one word with its leading blanks."""
        n, ranks, limit = len(word), self.ranks, self.limit
        size, after, before = [1] * n, list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank, i, 2) for i in range(n - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
        heapify(agenda)
        key = self._key(word, variant)
        while agenda:
            rank, i, length = heappop(agenda)
            j = after[i]
            if not size[i] or j >= n or size[i] + size[j] != length:
                continue  # one side has gone into another merge
            if limit:
                x = (key + int(rank) * 0xC2B2AE3D27D4EB4F + i * 0x165667B19E3779F9) & _WORD
                x = (x ^ x >> 29) * 0xBF58476D1CE4E5B9 & _WORD
                if x >> 32 < limit:
                    continue
            size[i], size[j], k = length, 0, after[j]
            after[i] = k
            if k < n:
                before[k] = i
                if (rank := ranks.get(word[i : k + size[k]])) is not None:
                    heappush(agenda, (rank, i, length + size[k]))
            if (p := before[i]) >= 0 and (rank := ranks.get(word[p : i + length])) is not None:
                heappush(agenda, (rank, p, size[p] + length))
        out, i = [], 0
        while i < n:
            piece = word[i : i + size[i]]
            if (number := self.ids.get(piece)) is None:
                out += (self.bytes[b] for b in piece.encode())
            else:
                out.append(number)
            i = after[i]
        return out

    def _key(self, word: str, variant: int) -> int:
        return (zlib.crc32(word.encode(), self.seed & 0xFFFFFFFF) << 8 | variant) * 0x9E3779B97F4A7C15 & _WORD

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that each pair of neighbours merges into, or _NONE."""
        keys = left.astype(np.int64) * len(self.piece_ids) + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where((self.pair_keys[at] == keys) & (right != _NONE), self.pair_pieces[at], _NONE)

    def segment_together(self, words: list[str], variant: int) -> list[bytes]:
        """What ``segment`` gives for each word, as int32 bytes, with one array step for the next merge of all words.

        Each row holds the symbols of a word, linked to their neighbours, and the piece that each would form with the next one.
        """
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        width = int(lengths.max()) + 2  # a free place on either side
        column = np.arange(width)
        symbols = np.full((len(words), width), _NONE, dtype=np.int32)
        symbols[(column > 0) & (column <= lengths[:, None])] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        after = np.repeat(np.minimum(column + 1, width - 1).astype(np.int8)[None], len(words), axis=0)
        before = np.repeat(np.maximum(column - 1, 0).astype(np.int8)[None], len(words), axis=0)
        pieces = np.full_like(symbols, _NONE)
        rows, columns = np.nonzero(symbols[:, 1:] != _NONE)
        pieces[rows, columns] = self._merged(symbols[rows, columns], symbols[rows, columns + 1])
        keys = np.array([self._key(w, variant) for w in words], dtype=np.uint64)
        rows = np.arange(len(words))
        while True:
            at = pieces[rows].argmin(axis=1)
            piece = pieces[rows, at]
            open_ = piece != _NONE
            rows, at, piece = rows[open_], at[open_], piece[open_]
            if not len(rows):
                break
            x = keys[rows] + self.piece_ranks[piece] * np.uint64(0xC2B2AE3D27D4EB4F) + (at - 1).astype(np.uint64) * np.uint64(0x165667B19E3779F9)
            x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            taken = x >> np.uint64(32) >= np.uint64(self.limit)
            pieces[rows[~taken], at[~taken]] = _NONE
            row, at, piece = rows[taken], at[taken], piece[taken]
            gone, left = after[row, at], before[row, at]
            right = after[row, gone]
            symbols[row, at], symbols[row, gone], pieces[row, gone] = piece, _NONE, _NONE
            after[row, at], before[row, right] = right, at
            pieces[row, at] = self._merged(piece, symbols[row, right])
            pieces[row, left] = self._merged(symbols[row, left], piece)
        left = symbols != _NONE
        data, ends = self.piece_ids[symbols[left]].tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [data[low:high] for low, high in zip([0, *ends], ends, strict=False)]

    def _learn(self, words: set[str], variant: int) -> None:
        """Remember the segmentations of new words."""
        known, groups = self.known[variant], {8: [], 16: [], SHORT: []}
        for word in words:
            size = next((s for s in groups if len(word) <= s), None)
            if size is None or not self.letters.issuperset(word):
                known[word] = np.array(self.segment(word, variant), dtype=np.int32).tobytes()
            else:
                groups[size].append(word)
        for group in groups.values():
            for low in range(0, len(group), WORDS):
                part = group[low : low + WORDS]
                known.update(zip(part, self.segment_together(part, variant), strict=True))
        self.room -= len(words)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        if self.room <= 0:
            self._forget()
        split, new, last = [], [set() for _ in range(VARIANTS)], VARIANTS - 1
        for text in texts:
            parts, seen, missing = [], {}, []
            for word in _CHUNKS.findall(f" {text}") if text else ():
                nth = seen[word] = seen.get(word, -1) + 1
                if (ids := self.known[nth & last].get(word)) is None:
                    missing.append((len(parts), word, nth & last))
                    new[nth & last].add(word)
                parts.append(ids)
            split.append((parts, missing))
        for variant, words in enumerate(new):
            if words:
                self._learn(words, variant)
        for parts, missing in split:
            for at, word, variant in missing:
                parts[at] = self.known[variant][word]
        return [np.frombuffer(b"".join(parts), dtype=np.int32) for parts, _ in split]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of piece ids, without the blank that encoding puts first."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:]


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """Texts in runs of about ``TOGETHER`` bytes; null texts as empty ones."""
    group, size = [], 0
    for text in utf8(texts):
        group.append(text or b"")
        size += len(text or b"")
        if size > TOGETHER:
            yield group
            group, size = [], 0
    yield group


def encode_pieces(docs: DataFrame, model_path: str, *, text_col: str = "text", dropout: float = DROPOUT, seed: int = SEED, pieces_col: str = "_pieces") -> DataFrame:
    """``docs`` with a struct column: ``n_tokens``, ``ids`` and ``lossless`` (the ids decode to the text).

    A null text has null ids, an empty text an empty list; both have 0 tokens and are lossless.
    """
    ship_package(docs.sparkSession)
    coder = docs.sparkSession.sparkContext.broadcast(PieceCoder(model_path, dropout, seed))

    def convert(texts: pa.Array) -> pa.Array:
        own, lengths, found, lossless = coder.value, [], [], []
        for group in _groups(texts):
            for text, ids in zip(group, own.encode_all([t.decode() for t in group]), strict=True):
                lossless.append(own.decode(ids) == text)
                lengths.append(len(ids))
                found.append(ids)
        ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        mask = texts.is_null()
        values = pa.array(np.concatenate(found) if found else np.empty(0, np.int32), pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=mask)
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int32()), lists, pa.array(lossless, pa.bool_())], ["n_tokens", "ids", "lossless"])

    return docs.withColumn(pieces_col, F.arrow_udf(convert, "struct<n_tokens: int, ids: array<int>, lossless: boolean>")(F.col(text_col)))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document; the model file lies in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).select("doc_id", "_pieces.*")
