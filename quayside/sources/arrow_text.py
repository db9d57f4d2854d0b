"""Convert Arrow arrays of any type to strings, matching the format of Spark's string cast."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NON_FINITE = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}


def as_text(values: pa.Array) -> pa.Array:
    """Cast the values to strings, preserving nulls."""
    data_type = values.type
    if pa.types.is_dictionary(data_type):
        return as_text(values.dictionary_decode())
    if pa.types.is_float32(data_type) or pa.types.is_float64(data_type):
        return _floats_as_text(values)
    if pa.types.is_timestamp(data_type):
        with_fraction = values.cast(
            pa.timestamp("ns" if data_type.unit == "ns" else "us")
        ).cast(pa.string())
        return pc.ascii_rtrim(pc.ascii_rtrim(with_fraction, "0"), ".")
    if pa.types.is_nested(data_type):
        strings = [
            None if value is None else json.dumps(value, default=str)
            for value in values.to_pylist()
        ]
        return pa.array(strings, pa.string())
    return values.cast(pa.string())


def _floats_as_text(values: pa.Array) -> pa.Array:
    """Format floats as the shortest decimal that round-trips at the same precision: ``1.0``, ``0.3``, ``1.0E7``."""
    encoded = values.dictionary_encode()
    numbers = encoded.dictionary.to_numpy(zero_copy_only=False)
    strings = encoded.dictionary.cast(pa.string())
    strings = pc.if_else(
        pc.match_substring(strings, "."),
        strings,
        pc.binary_join_element_wise(strings, "0", "."),
    )
    magnitudes = np.abs(numbers)
    use_scientific = ~((magnitudes == 0) | ((magnitudes >= 1e-3) & (magnitudes < 1e7)))
    if use_scientific.any():
        strings = pc.replace_with_mask(
            strings,
            use_scientific,
            pa.array(
                [_format_scientific(number) for number in numbers[use_scientific]]
            ),
        )
    return strings.take(encoded.indices)


def _format_scientific(number: np.floating) -> str:
    text = np.format_float_scientific(number, trim="0", exp_digits=1)
    return _NON_FINITE.get(text) or text.replace("e+", "e").upper()
