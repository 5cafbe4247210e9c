"""Tokenize documents and split the token ids into chunks that fit the sequence length."""

import re
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.batches import broadcast_with_cloudpickle, split_batches
from tillroll.llm.documents import text_or_empty

ID_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")),
        ("ids", pa.binary()),
    ]
)
_TEXT_BATCH_BYTES = 4 << 20
_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_BYTES = 32 << 20
_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-įĲ-ž]+)([{_PUNCTUATION}]*)")
_SPACING_PROBE = " It's  a\tprobe,\n\nwith 12 34 kinds . . of\r\nspacing\x0b\x0cé "


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into chunks of ``max_length`` plus a remainder.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library; it only needs to exist on the driver.
    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``, packed as little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Duplicate
    rows and rows with a null id are tokenized normally. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for one token")
    broadcast_encoder = broadcast_with_cloudpickle(
        docs.sparkSession, TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    packed_end_id = _pack_ids([end_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_per_id = ID_TYPE.itemsize
        for batch in split_batches(batches, limit=_TEXT_BATCH_BYTES):
            chunks = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(),
                broadcast_encoder.value.encode(batch["text"]),
            ):
                ids = encoded + packed_end_id
                for start in range(0, len(ids), max_length * bytes_per_id):
                    chunk = ids[start : start + max_length * bytes_per_id]
                    chunks.append(
                        (
                            doc_id,
                            start // bytes_per_id,
                            len(chunk) // bytes_per_id,
                            len(ids) // bytes_per_id,
                            chunk,
                        )
                    )
            yield pa.record_batch(list(map(list, zip(*chunks))), schema=_CHUNK_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class TextEncoder:
    """A tokenizer with two fast paths, each enabled only if a probe shows that it reproduces the tokenizer's ids.

    If a word's ids do not depend on the surrounding whitespace, they are cached. If Latin letters are normalized and
    pre-tokenized character by character, an uncached word of such letters and punctuation goes directly to the subword
    model, which skips the much slower offset tracking.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        # Cache keys are bytes for raw words and strings for the normalized words passed to the subword model.
        self._ids_of_word: dict[bytes | str, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Return the packed token ids of each text, without special tokens."""
        if not self._drops_white_space:
            return [self._encode_whole(text) for text in texts.to_pylist()]
        if (
            len(self._ids_of_word) > _MAX_CACHED_WORDS
            or self._remembered_bytes > _MAX_CACHED_BYTES
        ):
            self._ids_of_word, self._remembered_bytes = {}, 0
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        cache = self._ids_of_word
        distinct_words = words.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        ids = pa.array(
            [cache.get(word) or self._remember(word) for word in distinct_words],
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _subwords(self) -> Callable[[str], list]:
        return self._tokenizer.model.tokenize

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._encode_whole(_SPACING_PROBE) == b"".join(
            map(self._encode_whole, _SPACING_PROBE.split())
        )

    @cached_property
    def _spelling(self) -> dict[int, str] | None:
        """Translation table from Latin letters to subword model input, or None if per-letter translation is unsafe."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return None
        letters = [
            chr(code_point)
            for code_point in range(0x180)
            if _PLAIN_WORD.fullmatch(chr(code_point))
        ]
        pre_tokenized = [
            pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in letters
        ]
        char_map = {
            ord(letter): "".join(text for text, _ in parts)
            for letter, parts in zip(letters, pre_tokenized)
        }
        for letter, punctuation in zip(letters, cycle(["", *_PUNCTUATION])):
            word = f"{letter}an{letter}"
            fast_path_ids = self._encode_spelled(
                word.translate(char_map)
            ) + self._encode_whole(punctuation)
            if fast_path_ids != self._encode_whole(word + punctuation):
                return None
        return char_map

    def _encode_whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_spelled(self, normalized: str) -> bytes:
        return _pack_ids([token.id for token in self._subwords(normalized)])

    def _remember(self, word: bytes) -> bytes:
        text, cache = word.decode(), self._ids_of_word
        if plain_match := self._spelling and _PLAIN_WORD.fullmatch(text):
            letters, punctuation = plain_match.groups()
            normalized = letters.translate(self._spelling)
            ids = cache.get(normalized) or cache.setdefault(
                normalized, self._encode_spelled(normalized)
            )
            if punctuation:
                ids += cache.get(punctuation.encode()) or self._remember(
                    punctuation.encode()
                )
        else:
            ids = self._encode_whole(text)
        cache[word] = ids
        self._remembered_bytes += len(word) + len(ids)
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
