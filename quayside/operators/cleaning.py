"""Rule-based cleaning and type conversion of string columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, isnull, lit, when

from quayside.functions import parsing
from quayside.operators.keys import has_null


@dataclass(frozen=True)
class ColumnRule:
    """Rule for converting a string column to a typed column.

    if_absent, if_junk: defaults for null and unparseable values, respectively.
    non_negative: clamp negative numbers to 0.
    required: drop rows where the source column is null.
    expected: the valid values for a flag. Other values are kept and counted in quality reports.
    time_format: a Spark datetime pattern, for timestamps not formatted as ``yyyy-MM-dd HH:mm:ss``.
    """

    source: str
    target: str
    data_type: str
    if_absent: int | str | None = None
    if_junk: int | None = None
    non_negative: bool = False
    required: bool = False
    expected: tuple[str, ...] = ()
    time_format: str | None = None

    @property
    def is_numeric(self) -> bool:
        return self.data_type in ("int", "float", "double")

    @property
    def reading(self) -> str:
        """The name of the column that :func:`with_parsed_values` adds for this rule."""
        return f"{self.source}_reading"

    def cleaned(self) -> Column:
        """Return the cleaned, typed column aliased to its target name."""
        value = self.parsed()
        if self.if_junk is not None:
            value = coalesce(value, self._constant(self.if_junk))
        if self.if_absent != self.if_junk:
            value = when(isnull(self.source), self._constant(self.if_absent)).otherwise(
                value
            )
        if self.non_negative:
            value = greatest(self._constant(0), value)
        return _isolate_codegen(value).alias(self.target)

    def parsed(self) -> Column:
        """Parse the source column without applying defaults. Null or unparseable input yields null."""
        if self.data_type == "int":
            return parsing.to_int(self.source)
        if self.data_type == "timestamp_ntz":
            return parsing.to_timestamp_ntz(self.source, self.time_format)
        return (
            parsing.to_floating_point(self.source, self.data_type)
            if self.is_numeric
            else parsing.to_flag(self.source)
        )

    def _constant(self, value: int | str | None) -> Column:
        return lit(value).cast(self.data_type)


def _isolate_codegen(value: Column) -> Column:
    """Force an expression into its own generated method without changing its value.

    Spark compiles a whole projection into one Java method, and the JVM does not JIT-compile methods over 8,000 bytes,
    which makes cleaning a wide table several times slower. Repeating the expression triggers subexpression
    elimination, which moves it to a separate method and still evaluates it once.
    """
    return greatest(value, value)


def code_rule(source: str, target: str) -> ColumnRule:
    """Build a rule for an integer code: -1 if missing and null if unparseable, so the two stay distinguishable."""
    return ColumnRule(source, target, "int", if_absent=-1)


def timestamp_rule(
    source: str, target: str, time_format: str | None = None
) -> ColumnRule:
    """Build a rule for a required timestamp. Values that are present but unparseable become null."""
    return ColumnRule(
        source, target, "timestamp_ntz", required=True, time_format=time_format
    )


def quantity_rule(name: str, data_type: str) -> ColumnRule:
    """Build a rule for a count or distance: 0 if missing, unparseable or negative."""
    return ColumnRule(name, name, data_type, if_absent=0, if_junk=0, non_negative=True)


def amount_rule(name: str, data_type: str = "float") -> ColumnRule:
    """Build a rule for a monetary amount: 0 if missing or unparseable. Negative amounts are refunds and are kept."""
    return ColumnRule(name, name, data_type, if_absent=0, if_junk=0)


def flag_rule(name: str) -> ColumnRule:
    """Build a rule for a Y/N flag that defaults to ``N`` if missing."""
    return ColumnRule(name, name, "string", if_absent="N", expected=("Y", "N"))


def is_missing_required(rules: Sequence[ColumnRule]) -> Column:
    """Return whether any required source column is null."""
    required_cols = [rule.source for rule in rules if rule.required]
    return has_null(required_cols) if required_cols else lit(False)


def clean(
    raw_df: DataFrame, rules: Sequence[ColumnRule], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop rows missing a required value, then select ``passthrough_cols`` and one typed column per rule."""
    return raw_df.filter(~is_missing_required(rules)).select(
        *passthrough_cols, *[rule.cleaned() for rule in rules]
    )


def with_parsed_values(raw_df: DataFrame, rules: Sequence[ColumnRule]) -> DataFrame:
    """Add each column's parsed value, without defaults, so reports can reuse it instead of parsing again."""
    return raw_df.withColumns(
        {rule.reading: _isolate_codegen(rule.parsed()) for rule in rules}
    )
