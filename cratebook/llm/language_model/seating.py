"""Vectorised Gibbs sampling steps for the Chinese restaurant process.

Predictions depend on a seating arrangement only through the table count of each dish. Given one
auxiliary gamma variable per restaurant, those counts are conditionally independent, so all dishes
are sampled in the same step and a restaurant can be partitioned across many tasks.

All randomness is derived by hashing keys, so samples are identical across task retries and across
tasks that process parts of the same restaurant.
"""

from dataclasses import dataclass

import numpy as np

# Up to this many customers, table counts are sampled from their exact distribution.
EXACT_CUSTOMERS = 256


def mix_hash(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Return a salted 64-bit hash of each key, using the SplitMix64 finaliser."""
    hashes = keys.astype(np.uint64) * 0x9E3779B97F4A7C15 + np.asarray(salt).astype(
        np.uint64
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= factor
    return hashes ^ hashes >> 31


def _draw_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    return ((mix_hash(keys, salt) >> 12) + 0.5) / 2**52


def _draw_normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_draw_uniform(keys, 1))) * np.cos(
        2 * np.pi * _draw_uniform(keys, 2)
    )


def draw_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates using the method of Marsaglia and Tsang (2000)."""
    samples = _draw_uniform(keys, 0) ** (1 / shapes)
    pending = np.arange(len(shapes))
    while len(pending):
        mode = shapes[pending] + 2 / 3
        keys = mix_hash(keys, 4)
        normal = _draw_normal(keys)
        cube = np.maximum((1 + normal / np.sqrt(9 * mode)) ** 3, 1e-300)
        accepted = np.log(_draw_uniform(keys, 3)) < normal**2 / 2 + mode * (
            1 - cube + np.log(cube)
        )
        samples[pending[accepted]] *= (mode * cube)[accepted]
        pending = pending[~accepted]
        keys = keys[~accepted]
    return samples


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor prior for one level, with ``discount`` in (0, 1) and a positive ``strength``."""

    discount: float
    strength: float

    def own_share(self, customers, tables, total_customers):
        """Return the probability that the next customer joins one of a dish's existing tables."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_share(self, total_tables, total_customers):
        """Return the backoff weight: the probability of a new table drawn from the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_openness(self, total_tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable, given its total table count."""
        return self.discount * draw_gamma(
            self.strength / self.discount + total_tables, keys
        )

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Resample the table count of each dish, given its customer count.

        Each rate is the restaurant's auxiliary variable times the parent's probability of the dish.
        The probability of ``t`` tables is proportional to ``rate**t`` times a generalised Stirling
        number.
        """
        tables = np.ones(len(customers), np.int64)
        capped = np.minimum(customers, EXACT_CUSTOMERS + 1).astype(np.uint16)
        order = np.argsort(capped, kind="stable")
        by_count = np.split(
            order, np.searchsorted(capped[order], range(1, EXACT_CUSTOMERS + 2))
        )
        log_stirling = np.zeros(1)
        for count in range(2, min(EXACT_CUSTOMERS, customers.max(initial=0)) + 1):
            log_existing = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
            )
            if len(dishes := by_count[count]):
                logits = log_stirling[:, None] + np.arange(count)[:, None] * np.log(
                    rates[dishes]
                )
                cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
                tables[dishes] += (
                    cum_weights < _draw_uniform(keys[dishes], 0) * cum_weights[-1]
                ).sum(axis=0)
        frequent = by_count[-1]
        tables[frequent] += self._draw_many(
            customers[frequent] - 1, rates[frequent], keys[frequent]
        )
        return tables

    def _draw_many(
        self, customers: np.ndarray, rates: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Sample the number of tables beyond the first, using a saddle-point approximation."""
        discount = self.discount
        low = np.full(len(rates), -200.0)
        high = np.zeros(len(rates))
        for _ in range(50):
            middle = (low + high) / 2
            too_many = (
                rates * -np.expm1(middle) * np.exp(middle * (discount - 1)) > customers
            )
            low = np.where(too_many, middle, low)
            high = np.where(too_many, high, middle)
        mean = rates / discount * -np.expm1(low * discount)
        variance = np.maximum(
            mean - customers / (1 + (1 - discount) * np.expm1(-low)), 0
        )
        samples = np.rint(mean + np.sqrt(variance) * _draw_normal(keys))
        return np.clip(samples, 0, customers).astype(np.int64)
