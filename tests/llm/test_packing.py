"""Round-trip tests for tokenization and sequence packing."""

import os
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    random_text,
    table,
)
from tradelens.llm.pack_plan import (
    enumerate_length_combinations,
    plan_sequences,
    solve_repeats,
)
from tradelens.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    packing_manifest,
    with_placement,
)
from tradelens.llm.queries import packed_pieces
from tradelens.llm.tokenizing import Encoder


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_token_ids(tokenizer_file, texts):
    encoded = Tokenizer.from_file(tokenizer_file).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def as_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    parts = [
        "a",
        "The",
        "'s",
        "'",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "à",
        "漢",
    ]
    parts += ["😀", "हि", "12", ".", "<|endoftext|>", "<|", "|>", "<| |>", "\x00"]
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)] + [
        "x" * 9000 + " y",
        " " * 9000,
    ]
    assert list(
        map(as_ids, Encoder(path).encode([text.encode() for text in texts]))
    ) == reference_token_ids(path, texts)


def test_fast_path_matches_reference_tokenizer_across_unicode(tokenizer_file):
    code_points = [
        cp
        for cp in range(sys.maxunicode + 1)
        if not 0xD800 <= cp < 0xE000 and not 0x34000 < cp < 0xE0000
    ]
    texts = [
        "".join(f" {chr(cp)}'s" for cp in code_points[i : i + 50])
        for i in range(0, 215_000, 50)
    ]
    encoder = Encoder(tokenizer_file)
    assert encoder.fast is not None
    assert list(
        map(as_ids, encoder.encode([text.encode() for text in texts]))
    ) == reference_token_ids(tokenizer_file, texts)


def test_solver_reaches_least_squares_optimum():
    combos = enumerate_length_combinations(24)
    histogram = np.random.default_rng(0).integers(0, 1000, 25)
    assert len(combos) == len({tuple(row) for row in combos}) == 61 and set(
        combos.sum(axis=1)
    ) == {24}
    packing_matrix = np.array([np.bincount(row, minlength=25) for row in combos]).T[1:]
    repeats = solve_repeats(combos, histogram)
    gradient = packing_matrix.T @ (packing_matrix @ repeats - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-6
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 20) | st.integers(1, 10**11)),
    st.sampled_from([7, 25, 50]),
)
def test_plan_uses_each_piece_exactly_once(histogram, resolution):
    planned_counts = Counter()
    for lengths, repeats in plan_sequences(histogram, 50, resolution):
        assert 0 < sum(lengths) <= 50 and repeats > 0
        for length in lengths:
            planned_counts[length] += repeats
    assert planned_counts == histogram


def test_plan_finds_exact_fit_missed_by_greedy_packing():
    assert plan_sequences({40: 1000, 30: 2000}, 100) == [((40, 30, 30), 1000)]


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_file, as_if_large
):
    rng = random.Random(0)
    texts = [random_text(seed, rng.randrange(60)) for seed in range(400)] + [
        random_text("copy", 5)
    ] * 200
    placed_df = with_placement(
        tokenize_and_split(documents(spark, texts), tokenizer_file, 64), 64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(placed_df, 64).collect()
    }
    restored = [[] for _ in texts]
    sequence_lengths = Counter()
    for piece in sorted(pieces := placed_df.collect()):
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += as_ids(sequences[piece.sequence_id].ids)[
            piece.offset : piece.offset + piece.length
        ]
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(restored[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert restored == [[*ids, 0] for ids in reference_token_ids(tokenizer_file, texts)]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 64
    )
    assert sequence_lengths.total() > 64 * (len(sequence_lengths) - 1)


def test_poorly_fitting_pieces_are_split_instead_of_padded(spark):
    pieces_df = spark.range(1000).selectExpr(
        "id AS doc_id", "0L AS start", "600L AS length"
    )
    placed_df = with_placement(pieces_df)
    sequence_lengths = dict(placed_df.groupBy("sequence_id").sum("length").collect())
    assert [
        sequence_lengths[sequence_id] for sequence_id in range(len(sequence_lengths))
    ] == [1024] * 585 + [960]
    doc_totals_df = (
        placed_df.groupBy("doc_id").agg(F.count("*"), F.sum("length")).drop("doc_id")
    )
    assert set(doc_totals_df.collect()) == {(1, 600), (2, 600)}
    assert with_placement(pieces_df, max_padding=1).select(
        "length", "offset"
    ).distinct().collect() == [(600, 0)]


def test_manifest_checksums_match_whole_and_split_pieces(
    spark, tokenizer_file, as_if_large
):
    # Cover null IDs, duplicate IDs and two texts sharing an ID. Every remainder exceeds half the sequence length.
    rows = [
        (doc_id, " a" * 64 * (doc_id % 3) + " b c" * (18 + doc_id % 4))
        for doc_id in range(40)
    ]
    rows += [(None, " d e" * 22)] * 6 + [(7, " f g" * 23)] * 6
    manifest = packing_manifest(table(spark, rows), tokenizer_file, 64).collect()
    encoded = [
        [*ids, 0]
        for ids in reference_token_ids(tokenizer_file, [text for _, text in rows])
    ]
    ids_by_doc = {
        (doc_id, len(ids)): np.array(ids, "<u4")
        for (doc_id, _), ids in zip(rows, encoded)
    }
    for piece in manifest:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id, piece.doc_tokens][piece.start :][: piece.length]
        )
    coverage = Counter(
        (piece.doc_id, piece.start + i)
        for piece in manifest
        for i in range(piece.length)
    )
    assert coverage == Counter(
        (doc_id, pos)
        for (doc_id, _), ids in zip(rows, encoded)
        for pos in range(len(ids))
    )
    assert {piece.doc_id for piece in manifest if piece.start % 64} > {None, 7}


def test_sample_corpus_padding_is_below_half_a_percent(spark, sample_dir):
    tokens, sequences = (
        packed_pieces(spark, sample_dir)
        .agg(F.sum("length"), F.count_distinct("sequence_id"))
        .first()
    )
    assert tokens > 0.995 * 1024 * sequences


@pytest.mark.parametrize(("text", "ids"), [("a", 2), ("a b", 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, text, ids
):
    placed_df = with_placement(
        tokenize_and_split(documents(spark, [text]), tokenizer_file, 16), 16
    )
    assert len(as_ids(assemble_sequences(placed_df, 16).first().ids)) == ids


def test_handles_edge_case_rows(spark, tokenizer_file):
    pieces_df = tokenize_and_split(make_edge_case_documents(spark), tokenizer_file)
    placed = with_placement(
        pieces_df.withColumns({"rank": F.lit("mine"), "offset": F.lit("old")})
    ).collect()
    n_tokens = sum(
        len(ids) + 1
        for ids in reference_token_ids(
            tokenizer_file, [text for _, text in EDGE_CASE_ROWS]
        )
    )
    assert sum(piece.length for piece in placed) == n_tokens and {
        piece["rank"] for piece in placed
    } == {"mine"}
    assert len({(piece.sequence_id, piece.offset) for piece in placed}) == len(placed)
    assert [as_ids(piece.ids) for piece in placed if piece.doc_id in (1, 2)] == [
        [0],
        [0],
    ]
    assert (
        with_placement(
            tokenize_and_split(documents(spark, []), tokenizer_file)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        with_placement(pieces_df, 8)
