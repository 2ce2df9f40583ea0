"""A naive Bayes domain classifier for documents, built on native DataFrame operations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_prepend,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    posexplode_outer,
    transform,
    when,
    xxhash64,
)

from weirhouse.llm.frames import DOCUMENT_KEY, document_key, text_or_empty, split_words
from weirhouse.storage import materialize

_N_FEATURES = 1 << 15
_SMOOTHING = 0.2


@dataclass(frozen=True)
class DomainModel:
    """A fitted model: the domains, their priors, and their log-likelihoods per hashed word."""

    domains: list[str]
    priors: list[float]
    weights: DataFrame


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 10_000,
) -> DomainModel:
    """Fit the classifier on the documents labelled with one of ``domains``.

    ``labels`` has the columns ``doc_id`` and ``domain``. At most ``max_examples`` labels are used,
    sampled by a hash of the id. Duplicate labels and labels containing a null are ignored. A domain
    whose examples contain no words is excluded from the model.
    """
    sampled_labels = (
        labels.select("doc_id", "domain")
        .filter(col("doc_id").isNotNull() & col("domain").isin(list(domains)))
        .distinct()
        .orderBy(xxhash64("doc_id"), "domain")
        .limit(max_examples)
    )
    domain_counts = [count_if(col("domain") == domain) for domain in domains]
    # Add the sentinel feature -1 once per example; its counts are used to compute the priors.
    features = array_prepend(transform(split_words(text_or_empty()), _hash_feature), -1)
    feature_counts = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("domain", explode(features).alias("feature"))
        .groupBy("feature")
        .agg(array(*domain_counts).alias("counts")),
        "domain-words",
    )
    is_word = col("feature") >= 0
    domain_indices = range(len(domains))
    n_words, n_examples = feature_counts.agg(
        *(
            array(*(F.sum(when(condition, col("counts")[i])) for i in domain_indices))
            for condition in (is_word, ~is_word)
        )
    ).first()
    fitted_indices = [i for i in domain_indices if n_words[i]]

    def compute_log_likelihood(index: int) -> Column:
        count = coalesce(col("counts")[index], lit(0))
        return log((count + _SMOOTHING) / (n_words[index] + _SMOOTHING * _N_FEATURES))

    weights = (
        docs.sparkSession.range(_N_FEATURES, numPartitions=1)
        .select(col("id").cast("int").alias("feature"))
        .join(broadcast(feature_counts), "feature", "left")
        .select(
            "feature",
            *(
                compute_log_likelihood(i).alias(f"weight{pos}")
                for pos, i in enumerate(fitted_indices)
            ),
        )
    )
    total_examples = sum(n_examples[i] for i in fitted_indices)
    return DomainModel(
        [domains[i] for i in fitted_indices],
        [n_examples[i] / total_examples for i in fitted_indices],
        weights,
    )


def compute_domain_posteriors(
    docs: DataFrame, model: DomainModel, max_effective_words: int = 20
) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` (word count) and a ``posteriors`` array per document key.

    Words are not independent, so naive Bayes is overconfident on long texts. All words are scored,
    but their mean log-likelihood is weighted as at most ``max_effective_words`` words. For a text
    with no words, the posteriors equal the priors.
    """
    weight_columns = [name for name in model.weights.columns if name != "feature"]
    exploded_words = posexplode_outer(split_words(text_or_empty())).alias(
        "place", "word"
    )
    doc_scores = (
        docs.select(*document_key(), "text")
        .select(*DOCUMENT_KEY, exploded_words)
        .withColumn(
            "feature", when(col("word").isNotNull(), _hash_feature(col("word")))
        )
        .join(broadcast(model.weights), "feature", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_rows"),
            F.count("word").alias("n_words"),
            *(coalesce(F.sum(name), lit(0.0)).alias(name) for name in weight_columns),
        )
        .withColumn("n_tokens", expr("n_words DIV n_rows"))
    )
    damping = col("n_rows") * greatest(col("n_tokens") / max_effective_words, lit(1.0))
    logits = (
        col(name) / damping + log(lit(prior))
        for name, prior in zip(weight_columns, model.priors)
    )
    posteriors = col("posteriors")
    scale = col("scale")
    return (
        doc_scores.withColumn("posteriors", array(*logits).cast("array<double>"))
        .withColumn("scale", array_max(posteriors))
        .withColumn(
            "posteriors", transform(posteriors, lambda logit: exp(logit - scale))
        )
        .withColumn("scale", aggregate(posteriors, lit(0.0), lambda acc, x: acc + x))
        .withColumn("posteriors", transform(posteriors, lambda x: x / scale))
        .select(*DOCUMENT_KEY, "n_rows", "n_tokens", "posteriors")
    )


def _hash_feature(word: Column) -> Column:
    return F.hash(word).bitwiseAND(_N_FEATURES - 1)
