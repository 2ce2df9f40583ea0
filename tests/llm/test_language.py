from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    kept_own_columns,
    generate_text,
    with_conflicting_columns,
)
from weirhouse.llm.language import fit_languages, identify_languages

LANGUAGES = ("de", "en", "fr")


@pytest.fixture
def model(documents):
    examples = enumerate(100 * LANGUAGES)
    rows = [
        (i, generate_text(i, 5 + i, language), language) for i, language in examples
    ]
    invalid_rows = [
        (None, generate_text(0, 50, "ru"), None),
        (None, "123", "xx"),
        (None, None, "xx"),
    ]
    return fit_languages(
        with_conflicting_columns(documents([*rows, *invalid_rows, *50 * rows[:1]])), 60
    )


def test_identifies_language_of_unseen_texts_of_any_length(documents, model):
    cases = [
        (size, language)
        for size in (4, 10, 50, 400, 30_000)
        for language in 5 * LANGUAGES
    ]
    docs = documents(
        (i, generate_text(-i, *case), case[1]) for i, case in enumerate(cases, 1000)
    )
    rows = identify_languages(docs, model).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in rows)
    assert (
        set(model.languages) == set(LANGUAGES)
        and min(Counter(model.languages).values()) > 1
    )


def test_rejects_unknown_language_and_scores_full_text(documents, model):
    docs = documents(
        [
            generate_text(1, 200, "ru"),
            f"{'the ' * 5000} {generate_text(1, 900, 'fr').upper()}",
        ]
    )
    unknown, french = sorted(identify_languages(docs, model).collect())
    assert (
        unknown.rejected and unknown.lang_pred in LANGUAGES and french.lang_pred == "fr"
    )


def test_only_texts_without_letters_are_undetermined(documents, model):
    docs = documents((None, text) for text in 2 * EDGE_CASE_TEXTS)
    rows = identify_languages(with_conflicting_columns(docs, "score"), model).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and kept_own_columns(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


@pytest.mark.parametrize("labels, winner", [([], "und"), (["nl", "af"], "af")])
def test_handles_empty_training_set_and_tied_languages(documents, labels, winner):
    model = fit_languages(documents((1, "een twee", label) for label in labels))
    assert (
        identify_languages(documents(["een twee"]), model).first().lang_pred == winner
    )
