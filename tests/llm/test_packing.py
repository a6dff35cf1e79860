"""Tests for tokenization, chunking and best-fit sequence packing."""

import gc
import random
import weakref
from itertools import accumulate, groupby
from pathlib import Path
from string import punctuation

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderlake.llm.packing import BestFitPacker, pack, build_sequences
from tenderlake.llm.tokens import _Encoder, tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.rows import create_df, values

EDGE_CASE_TEXTS = [
    "It's  ΟΔΟΣ's e\u0301 \u0301x İ 12.5%\u2003wide\x1cfile\x00null",
    "before<|endoftext|> after <|startoftext|>",
    "a " * 15,
    "a " * 16,
]


@given(st.lists(st.integers(1, 16)))
@settings(deadline=None, database=None)
def test_best_fit_packer_matches_linear_search(lengths):
    packer, bin_loads = BestFitPacker(16), []
    for length in lengths:
        best_load = max((load for load in bin_loads if load + length <= 16), default=0)
        bin_index, offset = packer.place(length)
        if not best_load:
            bin_loads.append(0)
        assert offset == bin_loads[bin_index] == best_load
        bin_loads[bin_index] += length


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 16"):
        BestFitPacker(16).place(length)


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_pieces_match_full_text_tokenization(spark, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS, start=10)]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 16)):
            piece = token_ids[start : start + 16]
            expected.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_documents(rows)), path, 16, end_id=7
    )
    assert values(pieces_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "added", [[], ["sté"]], ids=["as published", "with an added word"]
)
def test_token_ids_match_tokenizer_for_random_words_with_accents_and_punctuation(
    spark, tmp_path, added
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    rng = random.Random(1)
    tokenizer.add_tokens(added)
    tokenizer.save(path := str(tmp_path / "vocabulary.json"))
    letters = [
        *filter(str.isalpha, map(chr, range(256))),
        *"stédm'" * 9,
        *"\u0301Σİ1",
        "sté",
    ]

    def generate_word() -> str:
        punctuation_chars = rng.choices(punctuation, k=rng.randint(0, 3))
        return "".join(rng.choices(letters, k=rng.randint(0, 5)) + punctuation_chars)

    texts = [" ".join(generate_word() for _ in range(50)) for _ in range(300)]
    encodings = [tokenizer.encode(text, add_special_tokens=False) for text in texts]
    expected = [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]
    pieces_df = tokenize_into_pieces(
        make_documents(enumerate(texts)), path, 2048, end_id=0
    )
    assert values(pieces_df, "doc_id", "ids") == list(enumerate(expected))


def test_encoder_is_freed_without_cyclic_gc():
    encoder = _Encoder(
        Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    encoder_ref = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert encoder_ref() is None
    finally:
        gc.enable()


@pytest.mark.parametrize("shard_pieces", [50_000, 1000])
def test_packed_sequences_are_contiguous_and_nearly_full(spark, shard_pieces):
    rng = random.Random(6)
    pieces = [
        (piece_id, min(64, 1 + int(rng.expovariate(1 / 15))))
        for piece_id in range(4000)
    ]
    packed_df = pack(create_df("number long, length long", pieces), 64, shard_pieces)
    placements = values(packed_df, "sequence_id", "offset", "length", "number")
    assert sorted((piece_id, length) for *_, length, piece_id in placements) == pieces

    sequence_lengths = []
    for _, rows in groupby(placements, key=lambda row: row[0]):
        _, offsets, lengths, _ = zip(*rows)
        *expected_offsets, sequence_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets
        sequence_lengths.append(sequence_length)
    assert (
        max(sequence_lengths) == 64
        and len(sequence_lengths) <= sum(sequence_lengths) / 64 + 4
    )


def test_packing_concatenates_token_ids_and_overwrites_existing_offsets(spark):
    rows = [
        (1, 3, b"aaaabbbbcccc", "x"),
        (None, 1, b"dddd", "x"),
        *[(2, 2, b"eeeeffff", "x")] * 2,
    ]
    pieces_df = create_df("doc_id long, length long, ids binary, offset string", rows)
    actual = (
        build_sequences(pack(pieces_df, 4))
        .orderBy("sequence_id")
        .drop("sequence_id")
        .collect()
    )
    assert actual == [
        (b"aaaabbbbccccdddd", [1, None], [0, 3]),
        (b"eeeeffff" * 2, [2, 2], [0, 2]),
    ]


def test_handles_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        make_documents([]), resolve_tokenizer_path("word_bpe_49k.json"), 16, 0
    )
    assert pack(pieces_df, 16).isEmpty()
