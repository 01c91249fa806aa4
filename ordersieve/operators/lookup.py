"""Join a fact table to a dimension when the dimension size and join key skew are not known in advance."""

from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.skew import find_hot_keys
from ordersieve.plans.sizing import fits_broadcast

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


@dataclass(frozen=True)
class LookupJoin:
    """A strategy for joining on ``key``, chosen from the dimension's size and the fact table's skew.

    A small dimension is broadcast. Otherwise both sides are shuffled: fact rows with a hot key are
    salted across several tasks, and the matching dimension row is replicated for each salt value.
    """

    key: str
    broadcast: bool = False
    hot_keys: DataFrame | None = None

    @classmethod
    def measure(cls, facts: DataFrame, dimension: DataFrame, key: str) -> Self:
        """Choose a join strategy. This scans both inputs, so pass source tables instead of expensive plans."""
        return (
            cls(key, broadcast=True)
            if fits_broadcast(dimension)
            else cls.shuffled(facts, key)
        )

    @classmethod
    def shuffled(cls, facts: DataFrame, key: str) -> Self:
        """Create a shuffle join strategy for a dimension of any size, scanning ``facts`` for hot keys."""
        return cls(key, hot_keys=find_hot_keys(facts, key))

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: JoinType, spread_by: str
    ) -> DataFrame:
        """Join ``facts`` to a dimension with one row per key. Null keys never match.

        ``spread_by`` names a fact column that varies within a hot key, such as the row id.
        The salt is derived from its hash, so a row goes to the same task on every retry.
        """
        if self.broadcast:
            joined = facts.join(F.broadcast(dimension), self.key, how)
        elif self.hot_keys is None:
            joined = facts.join(dimension, self.key, how)
        else:
            joined = self._salted_join(facts, dimension, how, spread_by)
        return joined.select(
            *facts.columns,
            *[name for name in joined.columns if name not in facts.columns]
        )

    def _salted_join(
        self, facts: DataFrame, dimension: DataFrame, how: JoinType, spread_by: str
    ) -> DataFrame:
        hot_keys = F.broadcast(self.hot_keys.toDF("_hot_key", "_slices"))
        num_salts = F.coalesce("_slices", F.lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.join(
                hot_keys, F.col(self.key).eqNullSafe(F.col("_hot_key")), "left"
            )
            return joined.select(*df.columns, salt.alias("_salt"))

        salted_facts = with_salt(
            facts, F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
        )
        replicated_dimension = with_salt(
            dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(replicated_dimension, [self.key, "_salt"], how).drop(
            "_salt"
        )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: JoinType, spread_by: str
) -> DataFrame:
    """Choose a strategy and join in one call. Intended for materialized inputs that are cheap to read twice."""
    return LookupJoin.measure(facts, dimension, key).join(
        facts, dimension, how, spread_by
    )
