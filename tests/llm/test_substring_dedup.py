import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    kept_own_columns,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from weirhouse.llm import substring_dedup
from weirhouse.llm.substring_dedup import dedup_substrings
from weirhouse.llm.words import TokenizedTexts


def brute_force_substring_dedup(texts, window):
    seen = set()
    for words in map(words_in, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        yield len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def test_hash_depends_only_on_words():
    long_word = b"a-word-of-more-than-sixteen-bytes"
    words = TokenizedTexts.of(
        [
            b" a\t" + long_word,
            b"",
            b"x a \n " + long_word + b" a " + long_word[:-1] + b"z ",
        ]
    )
    hashes = words.hashes(np.array([0, 3, 5, 4]), np.array([2, 5, 7, 6]))
    assert words.counts.tolist() == [2, 0, 5]
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3


@pytest.mark.parametrize("window, minimiser", [(20, 4), (5, 5), (1, 1)])
def test_matches_brute_force(documents, window, minimiser):
    rng = random.Random(5)
    passage = generate_text(0, 70)
    texts = [
        f"{generate_text(n, n % 37)}\n{passage}\t{generate_text(-n, n % 23)}"
        for n in range(1, 700)
    ]
    texts += [
        apply_random_edits(generate_text(1, 300), seed, seed) for seed in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=3000)) for _ in range(3)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(2, 19),
        generate_text(2, 20),
        generate_text(2, 100_000),
    ]
    rng.shuffle(texts)
    rows = sorted(dedup_substrings(documents(texts), window, minimiser).collect())
    actual = [(row.n_words, row.n_removed, words_in(row.text)) for row in rows]
    assert actual == list(brute_force_substring_dedup(texts, window))


def test_finds_duplicates_when_bucket_is_compacted_after_every_batch(
    spark, monkeypatch
):
    common_hashes = spark.sparkContext.broadcast(np.empty(0, np.uint64))
    input_batches = (
        pa.record_batch({"id": [doc_id], "tag": [0], "text": [generate_text(1, 50)]})
        for doc_id in (3, 1, 2)
    )
    shuffle_batches = substring_dedup._send(
        substring_dedup._WindowPartitioner(20, 4, 1, common_hashes), input_batches
    )
    monkeypatch.setattr(substring_dedup, "_FOLD_BYTES", 0)
    duplicate_spans = pa.concat_tables(
        substring_dedup._find_bucket_duplicates(shuffle_batches, 20)
    ).to_pylist()
    removed_positions = {
        (span["id"], span["begin"] + i)
        for span in duplicate_spans
        for i in range(span["n_words"])
    }
    assert removed_positions == {(doc_id, i) for doc_id in (2, 3) for i in range(50)}


def test_handles_whitespace_nulls_duplicate_rows_and_conflicting_columns(documents):
    passage = generate_text(0, 25)
    docs = documents(
        [(None, passage), (5, passage), (5, passage), (7, f" a\n{passage} b\n"), (8,)]
    )
    rows = dedup_substrings(with_conflicting_columns(docs, "removed")).collect()
    actual = {row.doc_id: (row.text, row.removed) for row in rows}
    assert len(rows) == 5 and kept_own_columns(rows)
    assert actual == {
        None: ("", [(0, 25)]),
        5: (passage, []),
        7: (" a\nb\n", [(1, 26)]),
        8: (None, []),
    }
