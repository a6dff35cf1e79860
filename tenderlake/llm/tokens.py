"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlake.llm.batches import slice_by_size
from tenderlake.llm.corpus import text_or_empty

ID_BYTES = 4

_BYTES_PER_BATCH = 2**22
_WORD_CACHE_SIZE = 600_000
# A plain word consists of Latin-1 letters followed by optional ASCII punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(punctuation)}]*)")
# Used to detect whether whitespace or neighbouring words affect a word's token ids.
_PROBE_TEXT = (
    "It's  a\ttest, of 12 3 Wörds...\n\n- And\x0b(more)\x0cOF\r\nthemxq. ?! "
    + "".join(f"the{char}{char} {char}the " for char in _LETTERS + punctuation)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split it every ``max_tokens`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in
    the document), ``length`` and ``ids`` (little-endian 32-bit integers). ``tokenizer_path`` is a
    ``tokenizers`` library file. Its contents are broadcast, so executors need no access to it.

    Null or empty text yields one piece containing only ``end_id``. Every row gets its own pieces,
    even if its id is null or duplicated. Empty input returns an empty result.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Cache the encoder in the broadcast value, which a Python worker retains until it runs other work.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _Encoder(tokenizer_bc.value["definition"])
        encoder = tokenizer_bc.value["encoder"]
        for batch in batches:
            for rows in slice_by_size(batch["text"], _BYTES_PER_BATCH):
                ids = encoder.encode(batch["text"][rows])
                ids_with_eos = pc.binary_join_element_wise(
                    ids, end_id.to_bytes(ID_BYTES, "little"), b""
                )
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids_with_eos, max_tokens
                )
                # Otherwise Arrow's pool retains freed memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty())
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.toDF("doc_id", "text").mapInArrow(tokenize, schema)


class _Encoder:
    """Encode texts as packed token ids, using fast paths that match the tokenizer on a probe text.

    If whitespace only separates words, each word is encoded once and cached. If preprocessing maps
    a plain word character by character, the word is passed directly to the tokenizer's model,
    which takes a third of the time.

    The encoder never stores its own bound methods. The resulting reference cycle would keep the
    tokenizer and word cache in worker memory during later jobs, until garbage collection runs.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._spelling = {
            ord(letter): self._as_given_to_model(letter) for letter in _LETTERS
        }
        self._in_full = partial(_encode_in_full, self._tokenizer)
        self._punctuation = lru_cache(maxsize=1024)(self._in_full)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + "".join(f"the{token.content} " for token in added_tokens)
        self._by_word, self._by_model = (
            b"".join(map(encode_word, probe.split())) == self._in_full(probe)
            for encode_word in (self._in_full, self._directly)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not (self._by_word or self._by_model):
            return pa.array(map(self._in_full, texts.to_pylist()), pa.binary())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = [self._known.get(word) or self._learn(word) for word in distinct_words]
        ordered_ids = pa.array(ids, pa.binary()).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ordered_ids), b""
        )

    def _learn(self, word: str) -> bytes:
        ids = self._directly(word) if self._by_model else self._in_full(word)
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known[word] = ids
        return ids

    def _directly(self, word: str) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._in_full(word)
        letters, trailing_punct = match.groups()
        if not (ids := trailing_punct and self._known.get(letters)):
            tokens = self._model.tokenize(letters.translate(self._spelling))
            ids = array("I", [token.id for token in tokens]).tobytes()
        return ids + self._punctuation(trailing_punct)

    def _as_given_to_model(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text


def _encode_in_full(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Array, max_tokens: int
) -> pa.RecordBatch:
    """Split token ids into pieces without copying, by reusing the data buffer with new offsets."""
    n_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
    n_pieces = -(-n_tokens // max_tokens)
    doc_idx = np.repeat(np.arange(len(ids)), n_pieces)
    piece_idx = np.arange(len(doc_idx)) - (np.cumsum(n_pieces) - n_pieces)[doc_idx]
    length = np.minimum(n_tokens[doc_idx] - piece_idx * max_tokens, max_tokens)
    offsets = np.concatenate([[0], np.cumsum(length * ID_BYTES)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), ids.buffers()[2]]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_tokens,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )
