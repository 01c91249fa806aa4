"""Labels for order amounts, as a built-in expression or as the caller's own Python code."""

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersieve.functions.money import to_cents

LabelRule = Callable[[Decimal], str | None]

# An order is medium above the first amount and large above the second.
MEDIUM_THRESHOLD = 50
LARGE_THRESHOLD = 200
LABEL_CACHE_SIZE = 250_000


def size_label(
    amount: Column,
    medium_above: float = MEDIUM_THRESHOLD,
    large_above: float = LARGE_THRESHOLD,
) -> Column:
    """``small``, ``medium`` or ``large``. A missing amount has no label."""
    return (
        F.when(amount > Decimal(str(large_above)), "large")
        .when(amount > Decimal(str(medium_above)), "medium")
        .when(amount.isNotNull(), "small")
    )


def make_size_rule(
    medium_above: float = MEDIUM_THRESHOLD, large_above: float = LARGE_THRESHOLD
) -> LabelRule:
    """The labels of ``size_label`` as a Python rule: the model for a caller's own rules."""
    limits = (Decimal(str(medium_above)), Decimal(str(large_above)))
    sizes = ("small", "medium", "large")
    return lambda amount: sizes[sum(amount > limit for limit in limits)]


def apply_label_rule(amount: Column, rule: LabelRule) -> Column:
    """Apply ``rule`` in Python to a money column. A task asks it about once per distinct amount.

    The rule never sees null: a missing amount has no label.
    """

    @F.arrow_udf("string")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        label_of = lru_cache(LABEL_CACHE_SIZE)(
            lambda cents: rule(Decimal(cents).scaleb(-2))
        )
        for batch in batches:
            coded = batch.dictionary_encode()
            yield pa.array(
                map(label_of, coded.dictionary.to_numpy().tolist()), pa.string()
            ).take(coded.indices)

    return label(to_cents(amount))
