"""Map codes and amounts to labels using literal expressions instead of lookup joins."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(code: Column, labels: Mapping[str, str], default: str) -> Column:
    """Map a code to its label by exact match. Unknown and null codes map to ``default``."""
    branches = [
        F.when(code.isin([key for key in labels if labels[key] == label]), label)
        for label in dict.fromkeys(labels.values())
    ]
    return F.coalesce(*branches, F.lit(default))


def bucketize(value: Column, upper_bounds: Mapping[str, float | None]) -> Column:
    """Return the first label whose upper bound exceeds the value. ``None`` means unbounded."""
    branches = [
        F.when(value.isNotNull() if upper_bound is None else value < upper_bound, label)
        for label, upper_bound in upper_bounds.items()
    ]
    return F.coalesce(*branches)
