"""Rule-based row labelling."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none matches."""
    return F.coalesce(*[F.when(condition, name) for name, condition in rules.items()])
