"""Scalar helpers shared by the operators: exact rounding and text formats."""

from tickflow.functions.numeric import (
    ExactMean,
    add_mean_inputs,
    exact_mean_aggregate,
    finish_means,
    mean_partials,
    nan_to_null,
    round_columns,
    round_decimal_text,
)
from tickflow.functions.text import (
    gate_key,
    iso_text,
    partition_key,
    processed_key,
    raw_key,
    suite_key,
    to_json_records,
)

__all__ = [
    "ExactMean", "add_mean_inputs", "exact_mean_aggregate", "finish_means", "mean_partials",
    "nan_to_null", "round_columns", "round_decimal_text", "iso_text", "partition_key", "raw_key", "processed_key",
    "suite_key", "gate_key", "to_json_records",
]
