from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    kept_own_columns,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from weirhouse.llm.domains import fit_domains
from weirhouse.llm.mixing import MixtureConfig, sample_mixture, with_mixing_rates

WEIGHTS = {"en": 0.3, "de": 0.3, "fr": 0.4}
LABELS_SCHEMA = "doc_id long, domain string"
LANGUAGES = 150 * ["en", "en", "en", "de", "de", "fr"]


@pytest.fixture
def corpus(documents, frame):
    """Return monolingual and short bilingual documents, and a model fit on a labelled subset."""
    texts = [
        generate_text(i, 40 + i % 50, language) for i, language in enumerate(LANGUAGES)
    ]
    texts += [f"{generate_text(i, 2)} {generate_text(i, 2, 'fr')}" for i in range(300)]
    docs = documents(texts)
    return docs, fit_domains(
        docs, frame(enumerate(LANGUAGES[:300]), LABELS_SCHEMA), list(WEIGHTS), 200
    )


def compute_expected_tokens(rows):
    return {
        domain: sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)
        for domain in WEIGHTS
    }


@pytest.mark.parametrize("max_rate", [1.0, 4.0])
def test_expected_tokens_match_target_weights_and_sample_matches_rates(
    corpus, max_rate
):
    mixture = MixtureConfig(WEIGHTS, max_rate)
    rows = sorted(
        with_mixing_rates(*corpus, mixture).collect(), key=lambda row: row.doc_id
    )
    assert [row.domain for row in rows[300:900]] == LANGUAGES[300:]
    assert sum(max(row.posteriors.values()) < 0.9 for row in rows[900:]) > 50
    assert all(
        0 <= row.rate <= max_rate and abs(row.n_copies - row.rate) < 1 for row in rows
    )

    total = sum(compute_expected_tokens(rows).values())
    shares = {
        domain: tokens / total
        for domain, tokens in compute_expected_tokens(rows).items()
    }
    assert shares == pytest.approx(WEIGHTS, abs=1e-3)
    assert sum(row.n_copies * row.n_tokens for row in rows) == pytest.approx(
        total, rel=0.1
    )
    sampled_counts = Counter(
        row.doc_id for row in sample_mixture(*corpus, mixture).collect()
    )
    assert sampled_counts == +Counter({row.doc_id: row.n_copies for row in rows})


def test_unreachable_target_uses_all_available_tokens(corpus):
    mixture = MixtureConfig(
        {"en": 0.5, "de": 0.0, "fr": 0.5}, max_rate=1.0, n_tokens=40_000
    )
    rows = with_mixing_rates(*corpus, mixture).collect()
    available_tokens = sum(row.n_tokens * row.posteriors["fr"] for row in rows)
    assert compute_expected_tokens(rows) == pytest.approx(
        {"en": 20_000, "de": 0, "fr": available_tokens}, abs=30
    )


def test_unweighted_domain_is_excluded_with_little_effect_on_others(corpus):
    rows = with_mixing_rates(
        *corpus, MixtureConfig({"en": 0.6, "de": 0.4}, max_rate=1.0)
    ).collect()
    tokens = compute_expected_tokens(rows)
    available_tokens = sum(row.n_tokens * row.posteriors["de"] for row in rows)
    assert (
        tokens["de"] > 0.9 * available_tokens
        and tokens["fr"] < 0.001 * available_tokens
    )
    assert tokens["en"] == pytest.approx(1.5 * tokens["de"], rel=0.002)


def test_handles_edge_case_texts_null_ids_duplicates_and_untrained_domains(
    documents, frame
):
    rows = [
        (100, generate_text(1, 50)),
        *3 * [(101, generate_text(2, 50, "de"))],
        *2 * [(None, generate_text(3, 50))],
    ]
    docs = with_conflicting_columns(
        documents([*EDGE_CASE_TEXTS, *rows]), "rate", "domain"
    )
    labels = [(100, "en"), (100, "en"), (101, "de"), (0, "fr"), (None, "fr"), (4, None)]
    model = fit_domains(docs, frame(labels, LABELS_SCHEMA), list(WEIGHTS))
    rate_rows = with_mixing_rates(docs, model, MixtureConfig(WEIGHTS)).collect()
    assert (
        model.domains == ["en", "de"]
        and len(rate_rows) == docs.count()
        and kept_own_columns(rate_rows)
    )
    assert all(row.n_tokens == len(words_in(row.text)) for row in rate_rows)
    assert all(row.rate == row.n_copies == 0 for row in rate_rows if not row.n_tokens)
    english_tokens = sum(
        row.rate * row.n_tokens * row.posteriors["en"] for row in rate_rows
    )
    assert english_tokens == pytest.approx(
        sum(row.rate * row.n_tokens for row in rate_rows) / 2, rel=0.01
    )


def test_samples_each_nonblank_text_once_when_there_are_no_labels(documents, frame):
    docs = with_conflicting_columns(documents([None, "a", "b c"]))
    sampled = sample_mixture(
        docs,
        fit_domains(docs, frame([], LABELS_SCHEMA), ["en"]),
        MixtureConfig(WEIGHTS),
    )
    assert sampled.columns == docs.columns and sorted(
        row.doc_id for row in sampled.collect()
    ) == [1, 2]
