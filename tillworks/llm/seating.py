"""Chinese restaurant process for a Pitman-Yor prior: predictive probabilities and table sampling."""

from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import hash_to_uniform

# Dishes with more customers than this use a saddle-point approximation of the exact distribution.
MAX_TABULATED_CUSTOMERS = 256


class PitmanYorPrior(NamedTuple):
    """Pitman-Yor hyperparameters: ``discount`` strictly between 0 and 1, and ``strength`` > 0."""

    discount: float
    strength: float

    def new_table(
        self, total_tables: np.ndarray, parent_prob: np.ndarray
    ) -> np.ndarray:
        """Return the weight of a new table for a dish, given its parent restaurant probability."""
        return (self.strength + self.discount * total_tables) * parent_prob

    def predict(
        self, dish_counts: np.ndarray, total_counts: np.ndarray, parent_prob: np.ndarray
    ) -> np.ndarray:
        """Return a dish's probability from its (tables, customers) counts and its restaurant's."""
        (tables, customers), (total_tables, total_customers) = dish_counts, total_counts
        weight = (
            customers
            - self.discount * tables
            + self.new_table(total_tables, parent_prob)
        )
        return weight / (self.strength + total_customers)


def sample_tables(
    customers: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    seeds: np.ndarray,
) -> np.ndarray:
    """Sample the table count of each dish, resampling all of its customers jointly.

    Conditional on the rest of the seating, ``c`` customers occupy ``t`` tables with probability
    proportional to ``new_table_weights ** t`` times the generalised Stirling number of ``c`` and
    ``t`` (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). Sampling is
    deterministic given each dish's seed.
    """
    tables = np.ones(len(customers), np.int64)
    uniforms = hash_to_uniform(seeds)
    order = np.argsort(customers)
    bounds = np.searchsorted(customers[order], np.arange(MAX_TABULATED_CUSTOMERS + 2))
    log_stirling = np.zeros(1)
    for size in range(2, min(customers.max(initial=0), MAX_TABULATED_CUSTOMERS) + 1):
        log_existing = log_stirling + np.log(size - 1 - discount * np.arange(1, size))
        log_stirling = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
        )
        dishes = order[bounds[size] : bounds[size + 1]]
        if not len(dishes):
            continue
        logits = log_stirling[:, None] + np.outer(
            np.arange(size), np.log(new_table_weights[dishes])
        )
        cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        tables[dishes] += (cum_weights < uniforms[dishes] * cum_weights[-1]).sum(axis=0)

    large_dishes = order[bounds[-1] :]
    trials, probs = _approximate_extra_tables(
        customers[large_dishes] - 1, new_table_weights[large_dishes], discount
    )
    for dish, num_trials, prob in zip(large_dishes, trials, probs):
        tables[dish] += np.random.default_rng(seeds[dish]).binomial(num_trials, prob)
    return np.minimum(tables, customers)


def _approximate_extra_tables(
    extra_customers: np.ndarray, new_table_weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return binomial parameters matching the mean and variance of a large dish's extra tables.

    Extra tables and customers are those beyond the first. With discount ``d`` and new-table weight
    ``a``, the generating function for the seatings of ``extra_customers`` is
    ``(1 - z) ** (d - 1) * exp(a * (1 - (1 - z) ** d) / d)``. Its saddle point is found by
    bisection on the odds ``z / (1 - z)``.
    """
    low = np.full(len(extra_customers), -60.0)
    high = np.full(len(extra_customers), 60.0)
    for _ in range(50):
        odds = np.exp(mid := (low + high) / 2)
        at_extra_tables = new_table_weights * odds * (1 + odds) ** -discount
        too_high = (1 - discount) * odds + at_extra_tables > extra_customers
        low = np.where(too_high, low, mid)
        high = np.where(too_high, mid, high)
    mean = -new_table_weights * np.expm1(-discount * np.log1p(odds)) / discount
    customer_variance = (1 - discount) * odds * (1 + odds) + at_extra_tables * (
        1 + (1 - discount) * odds
    )
    trials = np.ceil((mean / at_extra_tables) ** 2 * customer_variance).clip(1, 2.0**50)
    return trials.astype(np.int64), (mean / trials).clip(0, 1)
