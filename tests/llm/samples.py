"""Synthetic texts and brute-force reference helpers shared across tests."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing wh".split(),
    "de": "sch ung ein keit ä ü ß ge ver tz pf ach".split(),
    "fr": "eau é è que ment oi ç aux ier tre ou la".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "1234 !!",
    "a\x00b \x00",
    "no\u00a0break\u2028and\x85other\x1cspaces\u3000stay",
    "\U0001f600 漢字 İ é e\u0301 \U0001f600",
    "x" * 70_000,
    " echo" * 3000,
]

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_work _WORK_ _work__key id tag row node salt hash rank lines words count digest weight "
    "bucket host lot feature serial lane position a.b a`b"
).split()


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}-{i}"
    return " ".join(words)


def words_in(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def with_conflicting_columns(rows: DataFrame, *output_columns: str) -> DataFrame:
    return rows.withColumns(
        {name: lit("own") for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)}
    )


def kept_own_columns(rows: Sequence) -> bool:
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMN_NAMES)


def compute_expected_clusters(
    ids: Sequence[int], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return ``(id, link count, cluster id, is representative)`` for each entry in ``ids``."""
    n_links = [0] * len(ids)
    clusters = [{index} for index in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            n_links[i] += 1
            n_links[j] += 1
            if clusters[i] is not clusters[j]:
                for index in (merged := clusters[i] | clusters[j]):
                    clusters[index] = merged
    cluster_ids = [min(ids[index] for index in members) for members in clusters]
    return [
        (row_id, n, cluster_id, row_id == cluster_id)
        for row_id, n, cluster_id in zip(ids, n_links, cluster_ids)
    ]
