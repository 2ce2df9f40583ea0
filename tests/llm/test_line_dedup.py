import random
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    kept_own_columns,
    generate_text,
    with_conflicting_columns,
)
from weirhouse.llm.line_dedup import dedup_lines
from weirhouse.llm.perfect_hash import PerfectHash

FOOTER = "This footer is long enough to be compared as a line."


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line].append(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line, doc_ids in (
                (line, doc_ids_by_line[normalize(line)]) for line in lines
            )
            if len(normalize(line)) < 40 or len(doc_ids) < 5 or max(doc_ids) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 20_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 4 * n_keys + 256


@pytest.mark.parametrize(
    "lines_per_shard", [100_000, 20, 1], ids=["one", "several", "routed"]
)
def test_matches_brute_force_for_any_shard_count(documents, lines_per_shard):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 12) for seed in range(220)]
    line_pool += 4 * [
        FOOTER,
        f" {FOOTER.upper()}\t\r",
        f"\u00a0{FOOTER}",
        "é" * 39,
        "é" * 40,
        "É" * 40,
    ]
    texts = ["\n".join(rng.choices(line_pool, k=9)) for _ in range(120)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, f"{FOOTER}\n" * 20_000, ""], -5))
    deduped = dedup_lines(documents(rows), lines_per_shard=lines_per_shard)
    assert_rows_equal(
        deduped.select("doc_id", "text", "n_lines", "n_dropped"),
        list(brute_force_line_dedup(rows)),
    )
    uses_join = "Join" in deduped._jdf.queryExecution().optimizedPlan().toString()
    assert uses_join == (lines_per_shard == 1)


def test_duplicate_rows_count_separately_and_null_id_never_keeps_shared_line(documents):
    docs = documents((doc_id, f"{FOOTER}\nown") for doc_id in (None, 1, 1, 2, 2))
    rows = dedup_lines(with_conflicting_columns(docs, "n_lines")).collect()
    actual = {(row.doc_id, row.n_lines, row.n_dropped) for row in rows}
    assert len(rows) == 5 and actual == {(None, 2, 1), (1, 2, 1), (2, 2, 0)}
    assert kept_own_columns(rows)
