"""Resampling a corpus to target domain weights under soft domain membership.

Given sampling rates r, token counts t and posteriors p, a domain's expected token count is the sum
of r * t * p over all documents. Projected gradient descent fits these totals to their targets, with
rates bounded between zero and a maximum. Each step is one aggregation over the documents and
collects only a few values per domain to the driver. No Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    map_from_arrays,
    pmod,
    struct,
    when,
    xxhash64,
)

from weirhouse.llm.domains import DomainModel, compute_domain_posteriors
from weirhouse.llm.frames import (
    DOCUMENT_KEY,
    get_unused_column_prefix,
    with_document_attributes,
)
from weirhouse.storage import materialize

# Soft membership makes a domain's last tokens costly to sample, so the default size leaves headroom.
_HEADROOM = 0.97
# Keeps steps finite when the classifier cannot distinguish two domains.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class MixtureConfig:
    """Target token weights per domain and the limit on upsampling documents.

    If ``n_tokens`` is unset, the mixture is about as large as the weights allow at ``max_rate``,
    capped at the corpus size. Fitting ends when every domain's error is within ``tolerance`` as a
    fraction of the mixture size, when it stops improving, or after ``max_steps``.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    n_tokens: float | None = None
    tolerance: float = 1e-4
    max_steps: int = 40
    seed: int = 0

    def __post_init__(self):
        if min(self.weights.values(), default=-1) < 0 or self.max_rate <= 0:
            raise ValueError(
                "a mixture needs weights of 0 or more and a positive highest rate"
            )


def with_mixing_rates(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig
) -> DataFrame:
    """Add ``n_tokens``, per-domain ``posteriors``, the top ``domain``, ``rate`` and ``n_copies``.

    ``n_copies`` is the rate stochastically rounded using a document hash, so it is unbiased and
    reproducible. Rows with the same text and the same (or null) id are all counted and get the same
    result. A null or empty text has no tokens and a rate of 0.

    Weights of domains unknown to the model are redistributed proportionally. If no weighted domain
    remains, every text with at least one word gets a rate of 1, capped at ``max_rate``. Ties go to
    the first domain. Texts are never truncated, empty input returns no rows, and other columns are
    preserved unless an output column has the same name.
    """
    domain_names = lit(model.domains).cast("array<string>")

    def build_output_struct(attributes: Column) -> Column:
        posteriors = attributes["posteriors"]
        top_position = array_position(posteriors, array_max(posteriors)).cast("int")
        return struct(
            attributes["n_tokens"].alias("n_tokens"),
            map_from_arrays(domain_names, posteriors).alias("posteriors"),
            get(domain_names, top_position - 1).alias("domain"),
            attributes["rate"].alias("rate"),
            attributes["n_copies"].alias("n_copies"),
        )

    return with_document_attributes(
        docs, _compute_sampling_rates(docs, model, mixture), build_output_struct
    )


def sample_mixture(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig
) -> DataFrame:
    """Return each row, unchanged, ``n_copies`` times as computed by ``with_mixing_rates``."""
    copies_col = get_unused_column_prefix(docs) + "copies"
    copy_counts_df = _compute_sampling_rates(docs, model, mixture).select(
        *DOCUMENT_KEY, "n_copies"
    )
    joined_df = with_document_attributes(
        docs,
        copy_counts_df,
        lambda attributes: struct(attributes["n_copies"].alias(copies_col)),
    )
    copies = array_repeat(lit(True), col(copies_col).cast("int"))
    return joined_df.withColumn(copies_col, explode(copies)).drop(copies_col)


def _compute_sampling_rates(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig
) -> DataFrame:
    posteriors_df = materialize(
        compute_domain_posteriors(docs, model), "domain-posteriors"
    )
    weights = [mixture.weights.get(domain, 0.0) for domain in model.domains]
    rounding_offset = (
        pmod(xxhash64(lit(mixture.seed), *DOCUMENT_KEY), lit(2**40)) / 2**40
    )
    rate = when(
        col("n_tokens") > 0, _fit_rate(posteriors_df, weights, mixture)
    ).otherwise(0.0)
    return posteriors_df.withColumn("rate", rate).withColumn(
        "n_copies", floor(col("rate") + rounding_offset)
    )


def _fit_rate(
    posteriors_df: DataFrame, weights: Sequence[float], mixture: MixtureConfig
) -> Column:
    """Return a sampling rate expression that replays every descent step on a row's posteriors.

    Rate updates are scaled by the document's token count, and domain errors by the available tokens,
    so a step size of one is always safe. If the mixture size is not fixed, the targets are met under
    any error weighting, and weighting by domain overlap converges faster. Rates clipped at a bound
    slow the descent, so a domain's step size doubles while its residual is slow to shrink.
    """
    if not any(weights):
        return lit(min(1.0, mixture.max_rate))
    posteriors = [col("posteriors")[i] for i in range(len(weights))]

    def compute_expected_tokens(*rates: Column) -> np.ndarray:
        tokens = col("n_rows") * col("n_tokens")
        sampled_tokens = {f"drawn{i}": rate * tokens for i, rate in enumerate(rates)}
        sums = (
            F.sum(col(name) * posterior)
            for name in sampled_tokens
            for posterior in posteriors
        )
        totals_row = posteriors_df.withColumns(sampled_tokens).agg(*sums).first()
        return np.array([total or 0.0 for total in totals_row]).reshape(len(rates), -1)

    overlap = compute_expected_tokens(*posteriors)
    if not overlap.any():
        return lit(0.0)
    available_tokens = overlap.sum(axis=0)
    target_weights = np.array(weights) / sum(weights)
    target_size = mixture.n_tokens
    scales = np.diag(available_tokens)
    if target_size is None:
        bottleneck_size = (
            available_tokens[target_weights > 0] / target_weights[target_weights > 0]
        ).min()
        target_size = min(
            available_tokens.sum(), _HEADROOM * mixture.max_rate * bottleneck_size
        )
        scales = overlap
    preconditioner = np.linalg.inv(
        scales + _RIDGE_PENALTY * np.diag(1 + available_tokens)
    )

    initial_rate = min(mixture.max_rate, target_size / available_tokens.sum())
    rate_sql = f"{initial_rate:.17e}"
    current_tokens = initial_rate * available_tokens
    step_sizes = np.ones(len(weights))
    for _ in range(mixture.max_steps):
        residuals = target_size * target_weights - current_tokens
        if np.abs(residuals).max() <= mixture.tolerance * target_size:
            break
        step = preconditioner @ (step_sizes * residuals)
        update_sql = " + ".join(
            f"posteriors[{i}] * {coefficient:.17e}"
            for i, coefficient in enumerate(step)
        )
        trial_sql = f"least(greatest({rate_sql} + ({update_sql}), 0e0), {mixture.max_rate:.17e})"
        trial_tokens, bound_tokens = compute_expected_tokens(
            expr(trial_sql), when(expr(update_sql) > 0, float(mixture.max_rate))
        )
        trial_residuals = target_size * target_weights - trial_tokens
        improvement = 1 - (trial_residuals @ preconditioner @ trial_residuals) / (
            residuals @ preconditioner @ residuals
        )
        if improvement > 0:
            rate_sql, current_tokens = trial_sql, trial_tokens
        # No rates can exceed bound_tokens along the step, which may prove the target size infeasible.
        if (
            mixture.n_tokens is None
            and 0
            < _HEADROOM * bound_tokens @ step
            < target_size * target_weights @ step
        ):
            target_size = _HEADROOM * (bound_tokens @ step) / (target_weights @ step)
        elif step_sizes.max() == 1 and improvement < mixture.tolerance:
            break
        is_lagging = (trial_residuals * residuals > residuals**2 / 2) & (
            improvement >= mixture.tolerance
        )
        step_sizes = np.where(is_lagging, 2 * step_sizes, 1)
    return expr(rate_sql)
