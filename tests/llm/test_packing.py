"""Test that sequence packing matches naive best-fit decreasing and round-trips tokens exactly."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import tokens
from landfall.llm.packing import assemble_sequences, pack_documents
from landfall.llm.packing_plan import plan_best_fit
from landfall.llm.tokens import TOKENIZER_DIR_ENV_VAR, Encoder, read_tokenizer
from tests.llm.support import make_documents, make_text, with_clashing_columns

# Synthetic fragments that exercise case folding, Unicode composition, whitespace and special tokens.
FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 ́\0",
    *"aBΣİé1.'😀漢",
    "'s",
    "the",
    "<|endoftext|>",
]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bin_loads if load + length <= capacity]
        if candidates:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
def test_plan_matches_naive_best_fit_decreasing(histogram):
    bin_loads = Counter()
    for slots in plan_best_fit(histogram, 20):
        for index in range((slots.stop_rank - slots.first_rank) // slots.per_sequence):
            assert bin_loads[slots.first_sequence + index] == slots.offset
            bin_loads[slots.first_sequence + index] += slots.per_sequence * slots.length

    assert sorted(bin_loads) == list(range(len(bin_loads)))
    assert sorted(bin_loads.values()) == best_fit_decreasing(
        list(Counter(histogram).elements()), 20
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_ids_match_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    tokenizer_json = read_tokenizer(str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)))
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [""] * 100 + [
        "".join(rng.choices(FRAGMENTS, k=n % 30)) for n in range(2000)
    ]

    encoded_batches = Encoder(tokenizer_json).encode(
        pa.table({"text": texts}).to_batches(100)
    )

    actual = [
        list(token_ids)
        for _, ids, offsets in encoded_batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [(i, make_text(i, i % 37)) for i in range(150)]
    rows += [
        (None, "no id"),
        (200, None),
        (201, make_text("long", 20_000)),
        (202, "a " * 63),
        rows[7],
    ]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)
        )

    packed = pack_documents(
        with_clashing_columns(make_documents(spark, rows)), capacity=64
    )

    assembled = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: tuple(np.frombuffer(row.ids, "<u4")) for row in assembled
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed.collect()
    )
    lengths = [len(chunk[-1]) for chunk in expected.elements()]
    assert sorted(map(len, sequences.values())) == best_fit_decreasing(lengths, 64)


def test_result_is_independent_of_input_order(spark):
    rows = [(i, make_text(i, i % 5)) for i in range(60)]
    forward_df, reversed_df = (
        pack_documents(make_documents(spark, input_rows), 32)
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(forward_df.collect()) == sorted(reversed_df.collect())


def test_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).count() == 0
