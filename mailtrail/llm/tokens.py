"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from mailtrail.llm.columns import null_to_empty
from mailtrail.llm.workers import prepare_workers

ID_BYTES = 4
# Maximum number of cached words; uses about 100 MB per Python worker.
REMEMBERED_WORDS = 600_000

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_MAX_CACHED_WORD_LENGTH = 40
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_LATIN_WORD_PATTERN = re.compile(f"([{_LATIN_LETTERS}]+)([.,;:!?]*)")
_PROBE_TEXT = (
    f"  It's {_LATIN_LETTERS}, said\tZoë.\n\nWhy?! 3.14 (über-all) \r\n世界 end; "
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into `(doc_id, piece, start, length, ids)` rows without a shuffle.

    `end_id` is appended to each document's token ids. Only documents longer than `capacity` are
    split, into full pieces plus a remainder. `ids` holds little-endian unsigned 32-bit integers.
    A null or empty text yields only `end_id`. Every row is treated as a document, even with a null
    or duplicate id, and other columns are ignored. `tokenizer_path` points to a `tokenizers` file,
    which is read on the driver. Empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    prepare_workers(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_text_encoder(tokenizer_broadcast.value)
        end_bytes = _pack_ids([end_id])
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
            pieces = [
                p
                for doc_id, text in rows
                for p in _split_into_pieces(doc_id, encode(text) + end_bytes, capacity)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, pa.struct(_PIECES_SCHEMA))
            )

    text = F.make_valid_utf8(null_to_empty("text")).cast("binary").alias("text")
    return docs.select("doc_id", text).mapInArrow(
        tokenize_batches, from_arrow_schema(_PIECES_SCHEMA)
    )


@lru_cache(maxsize=1)
def get_text_encoder(definition: bytes) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed ids, cached per worker across tasks.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes each word
    independently, so its results can be cached per word. Other tokenizers encode whole texts.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        return _pack_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)

    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if end_of_word_suffix and tokenizer.normalizer and tokenizer.pre_tokenizer:
        word_cache = _WordIdCache(tokenizer, encode)
        if word_cache.encode(_PROBE_TEXT.encode()) == encode(_PROBE_TEXT.encode()):
            return word_cache.encode
    return encode


class _WordIdCache(dict):
    """A bounded cache mapping words to packed token ids.

    On a cache miss, the tokenizer would spend most of its time tracking offsets through
    normalisation. Words of Latin letters skip this by using a per-character translation table that
    reproduces the tokenizer's normalisation and pre-tokenization.
    """

    def __init__(self, tokenizer: Tokenizer, fallback_encode: Callable[[bytes], bytes]):
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenizer = tokenizer.pre_tokenizer
        self._spelling = {
            ord(letter): "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(normalize(letter))
            )
            for letter in _LATIN_LETTERS
        }
        self._ignores_case = self._spelling[ord("A")] == self._spelling[ord("a")]
        self._merge = tokenizer.model.tokenize
        self._encode_any = fallback_encode

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return self._encode_any(word)
        latin_match = _LATIN_WORD_PATTERN.fullmatch(word.decode())
        if not latin_match:
            ids = self._encode_any(word)
        elif latin_match[2]:
            ids = self[latin_match[1].encode()] + self[latin_match[2].encode()]
        elif self._ignores_case and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._merge(latin_match[1].translate(self._spelling))
                ]
            )
        if len(self) >= REMEMBERED_WORDS:
            # Evict the newest entries, since words first seen late tend to be the rarest.
            for _ in range(REMEMBERED_WORDS // 3):
                self.popitem()
        self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_into_pieces(
    doc_id: int | None, ids: bytes, capacity: int
) -> Iterator[tuple]:
    for piece_index, offset in enumerate(range(0, len(ids), capacity * ID_BYTES)):
        piece_ids = ids[offset : offset + capacity * ID_BYTES]
        yield doc_id, piece_index, piece_index * capacity, len(
            piece_ids
        ) // ID_BYTES, piece_ids
