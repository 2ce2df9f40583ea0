import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from weirhouse.llm.packing import assemble_sequences, pack_documents
from weirhouse.llm.packing_plan import enumerate_combinations, plan_runs, solve_repeats
from weirhouse.llm.tokens import get_default_tokenizer_path


def get_token_ids_by_document(pieces):
    ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(ids[piece.doc_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(piece.doc_tokens == len(ids[piece.doc_id]) for piece in pieces)
    return ids


def get_sequence_lengths(pieces, max_length):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= max_length
    return list(lengths.values())


def test_enumerates_all_length_combinations_that_fill_window():
    actual = sorted(map(tuple, enumerate_combinations(9).T.tolist()))
    candidates = ((a, b, 9 - a - b) for a in range(1, 9) for b in range(1, a + 1))
    assert actual == [
        lengths for lengths in candidates if 0 <= lengths[2] <= lengths[1]
    ]


def test_least_squares_fits_perfectly_packable_histogram():
    combinations = enumerate_combinations(128)
    rng = np.random.default_rng(3)

    def build_histogram(repeats):
        return np.bincount(combinations.ravel(), np.tile(repeats, 3))[1:]

    histogram = build_histogram(
        rng.integers(10**6, size=1429) * (rng.random(1429) < 0.2)
    )
    repeats = solve_repeats(combinations, np.append(0, histogram))
    assert (
        repeats.min() >= 0
        and np.abs(build_histogram(repeats) - histogram).sum() < 1e-4 * histogram.sum()
    )


def test_plan_for_billions_of_pieces_has_low_padding_without_splitting():
    histogram = np.append(0, np.linspace(3e7, 1e7, 1023)).astype(np.int64)
    runs, n_sequences = plan_runs(histogram, max_padding=1.0)
    assert histogram @ np.arange(1024) > 0.999 * 1024 * n_sequences
    assert {run.stride for run in runs} == {1024} and len(runs) < 100_000


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_concatenated_pieces_match_full_text_tokenization(documents, name):
    rng = random.Random(4)
    parts = ["it", "'s", *"a7é×я!   \n\x1c\x85\xa0\N{EM SPACE}"]
    texts = ["".join(rng.choices(parts, k=size)) for size in range(300)]
    texts += [*EDGE_CASE_TEXTS, "a\n <|endoftext|> b", generate_text(1, 30_000, "de")]
    path = get_default_tokenizer_path().replace("byte_bpe_50k", name)
    pieces = pack_documents(documents(texts), 64, path).collect()
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert get_token_ids_by_document(pieces) == {
        i: [*encoding.ids, 0] for i, encoding in enumerate(encodings)
    }
    lengths = get_sequence_lengths(pieces, 64)
    assert sum(lengths) > 0.997 * 64 * len(lengths)


@pytest.mark.parametrize("max_padding, n_sequences", [(1.0, 1500), (0.0, 900)])
def test_splits_documents_only_to_meet_max_padding(documents, max_padding, n_sequences):
    pieces = pack_documents(
        documents(1500 * ["a b c d e"]), 10, max_padding=max_padding
    ).collect()
    assert len(set(map(tuple, get_token_ids_by_document(pieces).values()))) == 1
    assert len(get_sequence_lengths(pieces, 10)) == n_sequences


@pytest.mark.parametrize(
    "n_more, size", [(0, 8), (1, 12)], ids=["power of two", "padded"]
)
def test_null_ids_and_duplicate_rows_are_packed_and_assembled(documents, n_more, size):
    docs = documents([(None, "a"), (1, "a b"), (1, "a b"), *n_more * [(2, None)]])
    pieces = pack_documents(
        with_conflicting_columns(docs, "ids", "length", "start"), 12
    )
    (sequence,) = assemble_sequences(pieces, 12, pad_id=-1).collect()
    assert len(sequence.input_ids) == size and sum(sequence.lengths) == 8 + n_more
    assert Counter(sequence.doc_ids) == Counter([None, 1, 1, *n_more * [2]])
    assert (
        sequence.input_ids.count(0) == 3 + n_more and sequence.input_ids.count(64) == 3
    )
