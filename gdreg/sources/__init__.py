"""Reading the input tables and keeping one current copy per key."""

from gdreg.sources.tables import (
    distinct_by_key,
    earliest_copy,
    latest_copy,
    read_table,
)
from gdreg.sources.observations import (
    current_observations,
    dense_training_rows,
    training_rows,
)
from gdreg.sources.models import (
    current_model,
    model_by_id,
    model_lookup,
)

__all__ = [
    "read_table",
    "latest_copy",
    "earliest_copy",
    "distinct_by_key",
    "current_observations",
    "training_rows",
    "dense_training_rows",
    "current_model",
    "model_by_id",
    "model_lookup",
]
