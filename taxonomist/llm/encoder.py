"""Whole texts to token ids with a cache of pieces, for use inside tasks.

Byte-level BPE vocabularies with the usual split pattern never join text across
a single space between two other characters, so a text is cut there, and each
distinct piece is encoded once and remembered. Words and marks in a piece are
tokens of their own, so the vocabulary's merges are applied to them directly;
other pieces take the tokenizer's full way. The ids equal those of the whole
text. The cache has a fixed size: when it is full, pieces not used again are forgotten.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

VOCABULARY = "byte_bpe_50k.json"
CACHE_PIECES = 600_000
JOINED_PIECES = 1_000
BATCH_CHARS = 2_000_000
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SPACE_PAIR = re.compile(r"\s\s")

# Letters in every version of Unicode: Latin, Cyrillic, Han and Hangul.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ʯЀ-ҁ一-龥가-힣"
_MARKS = r"!-&(-/:-@\[-`{-~"  # not the apostrophe, which may begin a contraction
_PART = re.compile(rf"[{_LETTERS}]+|[0-9]+|[{_MARKS}]+|\n")
_ONLY_PARTS = re.compile(rf"(?:[{_LETTERS}0-9{_MARKS}]|(?<=\S)\n(?=\S))+")
_SPLIT_AS_USUAL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

#: Byte-level vocabularies write these bytes as characters from 256 on, and all others as themselves.
_HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = np.arange(256, dtype="<u2")
_BYTE_LETTERS[_HIDDEN_BYTES] = 256 + np.arange(len(_HIDDEN_BYTES))
# Two bytes that no text contains, and so no merge, keep parts and pieces apart.
_PART_END, _PIECE_END = "\x00", "\x01"
_END_LETTERS = "\xfe\xff"
_BYTE_LETTERS[:2] = [ord(c) for c in _END_LETTERS]


def tokenizer_spec(path: str | None = None) -> str:
    """The vocabulary file's content, read where the job is started and shipped to its tasks."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        return f.read()


def id_type(spec: str) -> str:
    """The smallest unsigned integer type that holds every id of the vocabulary."""
    return _id_type(Tokenizer.from_str(spec))


def _id_type(tokenizer: Tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _merging(spec: str) -> Tokenizer | None:
    """The vocabulary's merges alone, if it splits texts as usual; each piece comes once, so they keep no cache."""
    rules = json.loads(spec)
    split, model = rules.get("pre_tokenizer") or {}, {k: v for k, v in rules["model"].items() if v is not None}
    if rules.get("normalizer") or model.pop("type", "") != "BPE" or not _SPLIT_AS_USUAL.items() <= split.items():
        return None
    vocabulary = model.pop("vocab")
    if {t for t in vocabulary if any(end in t for end in _END_LETTERS)} != set(_END_LETTERS):
        return None
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model.pop("merges")]
    return Tokenizer(BPE(vocabulary, merges, cache_capacity=0, **model))


class Encoder:
    """``special_as_text``: a special token's string in a text, such as an end mark, is read as ordinary text."""

    def __init__(self, spec: str, special_as_text: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = special_as_text
        self.dtype = np.dtype(_id_type(self.tokenizer))
        # Added tokens that are looked for in a text may stand anywhere, also inside a word.
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.merging = _merging(spec) if special_as_text and all(token.special for token in added) else None
        # Pieces at the start of a text, and those that follow a space; ``old`` has them until the cache was last full.
        self.known: dict[str, dict[str, bytes]] = {"": {}, " ": {}}
        self.old: dict[str, dict[str, bytes]] = {"": {}, " ": {}}

    def _pieces(self, lead: str, pieces: set[str]) -> dict[str, bytes]:
        """The ids of at least these pieces after ``lead``."""
        if len(self.known[lead]) > CACHE_PIECES:
            self.old[lead], self.known[lead] = self.known[lead], {}
        known, old = self.known[lead], self.old[lead]
        new = pieces.difference(known)
        if old:
            known.update([(p, old[p]) for p in new if p in old])
            new = new.difference(old)
        if self.merging:
            new = self._merge(known, lead, new)
        if new:
            found = self.tokenizer.encode_batch_fast([lead + p for p in new], add_special_tokens=False)
            known.update((p, np.array(f.ids, self.dtype).tobytes()) for p, f in zip(new, found))
        return known

    def _merge(self, known: dict[str, bytes], lead: str, pieces: set[str]) -> list[str]:
        """Adds the pieces that hold only words and marks to ``known``, and returns the others."""
        plain, parted, others = [], [], []
        for piece in pieces:
            if piece.isascii() and piece.isalpha():
                plain.append(piece)
                parted.append(piece)
            elif _ONLY_PARTS.fullmatch(piece):
                plain.append(piece)
                parted.append(_PART_END.join(_PART.findall(piece)))
            else:
                others.append(piece)
        part_end, piece_end = map(self.merging.token_to_id, _END_LETTERS)
        size = self.dtype.itemsize
        for at in range(0, len(plain), JOINED_PIECES):
            text = lead + (_PIECE_END + lead).join(parted[at:at + JOINED_PIECES])
            letters = _BYTE_LETTERS[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-16-le")
            ids = np.array(self.merging.encode_batch_fast([letters], add_special_tokens=False)[0].ids, self.dtype)
            ids = ids[ids != part_end]
            data, start = ids.tobytes(), 0
            ends = np.append(np.nonzero(ids == piece_end)[0], len(ids)) * size
            for piece, end in zip(plain[at:at + JOINED_PIECES], ends.tolist(), strict=True):
                known[piece] = data[start:end]
                start = end + size
        return others

    def encode(self, texts: list[str], end_id: int | None = None) -> list[np.ndarray]:
        end = b"" if end_id is None else np.array([end_id], self.dtype).tobytes()
        cut = [_SINGLE_SPACE.split(t) if _SPACE_PAIR.search(t) else t.split(" ") for t in texts]
        heads = [pieces.pop(0) for pieces in cut]
        first = self._pieces("", set(heads))
        later = self._pieces(" ", set().union(*cut)).__getitem__
        return [np.frombuffer(b"".join([first[head], *map(later, pieces), end]), self.dtype)
                for head, pieces in zip(heads, cut)]


@lru_cache(maxsize=1)
def task_encoder(spec: str, special_as_text: bool) -> Encoder:
    """One encoder for each Python worker: later tasks find its pieces."""
    return Encoder(spec, special_as_text)


def encoded_rows(batches: Iterator[pa.RecordBatch], spec: str, end_id: int, special_as_text: bool) -> Iterator[tuple[int | None, np.ndarray]]:
    """(id, token ids with the end id) for Arrow batches of (id, text)."""
    encoder = task_encoder(spec, special_as_text)
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BATCH_CHARS:
                yield from zip(ids, encoder.encode(texts, end_id))
                ids, texts, size = [], [], 0
        yield from zip(ids, encoder.encode(texts, end_id))
