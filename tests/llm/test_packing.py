from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from breachlake.llm.packing import (
    PackingConfig,
    Piece,
    schedule_balanced_steps,
    pack_documents,
    pack_tiers,
    build_padded_sequences,
)
from breachlake.llm.queries import WORD_VOCABULARY
from breachlake.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), max_size=60))
def test_every_token_is_packed_once_and_at_most_one_short_sequence_is_underfilled(
    lengths,
):
    packed = pack_tiers(lengths, (4, 16, 64))
    pieces = [
        piece
        for sequences in packed.values()
        for sequence in sequences
        for piece in sequence
    ]
    packed_tokens = sorted(
        (doc_idx, start + offset)
        for length, doc_idx, start in pieces
        for offset in range(length)
    )
    assert packed_tokens == [
        (doc_idx, offset)
        for doc_idx, length in enumerate(lengths)
        for offset in range(length)
    ]
    token_counts = [
        (tier, sum(piece.length for piece in sequence))
        for tier, sequences in packed.items()
        for sequence in sequences
    ]
    assert [(tier, count < tier) for tier, count in token_counts if count != tier] in (
        [],
        [(4, True)],
    )


def test_gap_in_long_sequence_is_filled_with_whole_document_from_shorter_tier():
    assert pack_tiers([13, 3, 2, 2], (4, 16)) == {
        16: [[Piece(13, 0, 0), Piece(3, 1, 0)]],
        4: [[Piece(2, 3, 0), Piece(2, 2, 0)]],
    }


def test_steps_balance_device_load_and_split_few_documents():
    lengths = (
        np.random.default_rng(0).lognormal(6, 1, 3000).astype(int).clip(1).tolist()
    )
    steps = list(schedule_balanced_steps(lengths, PackingConfig()))
    total_max_load = 0
    total_mean_load = 0
    for step in steps:
        loads = np.bincount(
            [device for _, device, _ in step],
            [sum(p.length**2 for p in sequence) for *_, sequence in step],
            8,
        )
        total_max_load = total_max_load + loads.max()
        total_mean_load = total_mean_load + loads.mean()
        assert len({tier for tier, *_ in step}) == 1
    assert total_max_load < 1.05 * total_mean_load
    assert sum(len(sequence) for step in steps for *_, sequence in step) < 1.25 * len(
        lengths
    )


def test_edge_case_rows_can_be_reconstructed_from_pieces(spark):
    rows = [*make_edge_case_rows(), *[(7, generate_prose(7, 900))] * 20]
    docs = documents(spark, rows).withColumns({"pool": lit("x"), "length": lit(0)})
    packing_args = (
        vocabulary_path(WORD_VOCABULARY),
        2,
        PackingConfig(pool_bytes=40_000),
    )
    pieces = pack_documents(docs, *packing_args).collect()
    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = reconstructed[piece.doc_id, piece.doc_no, piece.doc_tokens]
        assert (piece.start, 4 * piece.length) == (len(token_ids), len(piece.ids))
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    expected = Counter(
        (id, *reference_token_ids(WORD_VOCABULARY, text), 2) for id, text in rows
    )
    assert (
        Counter(
            (id, *token_ids)
            for (id, _, num_tokens), token_ids in reconstructed.items()
            if num_tokens == len(token_ids)
        )
        == expected
    )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= piece.tier - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert Counter(
        pack_documents(docs.repartition(5), *packing_args).collect()
    ) == Counter(pieces)


def test_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), vocabulary_path(WORD_VOCABULARY), 2
        ).collect()
        == []
    )


def test_sequences_preserve_piece_order_and_are_right_padded(spark):
    pieces = pack_documents(
        documents(spark, make_edge_case_rows(3000)),
        vocabulary_path(WORD_VOCABULARY),
        end_id=2,
    )
    ordered_pieces = pieces.orderBy("offset").collect()
    sequences = build_padded_sequences(pieces, pad_id=70_000).collect()
    assert sorted(row.sequence_id for row in sequences) == sorted(
        {piece.sequence_id for piece in ordered_pieces}
    )
    assert any(sum(row.lengths) < row.tier for row in sequences)
    for row in sequences:
        sequence_pieces = [
            piece for piece in ordered_pieces if piece.sequence_id == row.sequence_id
        ]
        assert list(zip(row.doc_ids, row.lengths)) == [
            (piece.doc_id, piece.length) for piece in sequence_pieces
        ]
        padding = (70_000).to_bytes(4, "little") * (row.tier - sum(row.lengths))
        assert row.ids == b"".join(piece.ids for piece in sequence_pieces) + padding
    assert build_padded_sequences(pieces.limit(0), pad_id=0).collect() == []
