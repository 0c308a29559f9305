"""Column expressions shared by the operators."""

from fraudscope.functions.columns import (
    count_if, flag, money_sum, nan_to_null, ratio, round_half_up, uniform,
)

__all__ = ["count_if", "flag", "money_sum", "nan_to_null", "ratio", "round_half_up", "uniform"]
