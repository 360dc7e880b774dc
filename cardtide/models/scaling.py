"""Z-score standardisation of numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and population standard deviation. Constant columns have a standard deviation of 0."""

    names: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str]) -> "Scaling":
        # Detect constant columns by min and max, since floating-point error can give them a tiny non-zero stddev.
        stddevs = [
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in names
        ]
        means = [F.coalesce(F.avg(name), F.lit(0.0)) for name in names]
        return cls(names, *df.agg(F.array(*means), F.array(*stddevs)).first())

    def columns(self) -> list[Column]:
        """Return the standardised columns under their original names. Constant columns become 0."""
        return [
            ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
            for name, mean, stddev in zip(self.names, self.means, self.deviations)
        ]
