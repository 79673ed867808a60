"""Int8 vector quantization, which is precise enough for candidate generation."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, greatest, rint, transform

from boxledger.llm.expressions import let

_INT8_MAX = 127


def quantize_int8(vector: Column | str) -> Column:
    """Quantize a finite, non-zero vector to int8, scaling its largest absolute value to 127."""

    def quantize(max_abs: Column) -> Column:
        return transform(
            vector, lambda value: rint(value / max_abs * _INT8_MAX).cast("byte")
        )

    return let(greatest(array_max(vector), -array_min(vector)), quantize)


def max_quantization_angles(codes: np.ndarray) -> np.ndarray:
    """Return each code's maximum angular error, given at most 0.5 rounding error per component."""
    max_error_norm = np.sqrt(codes.shape[1]) / 2
    return np.arcsin(np.minimum(max_error_norm / np.linalg.norm(codes, axis=1), 1))
