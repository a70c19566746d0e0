"""Formulas: columns computed with window functions over a symbol's series.

Every window operator costs a pass over the rows, and Spark re-evaluates a window expression each
time it appears. Formulas therefore name their window expressions and arrange them in layers.
Merged formulas share each layer's operators, and expressions are deduplicated by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Expressions = Mapping[str, str]

# Zero-based row number within the window partition, available to every formula.
POSITION_COLUMN = "_position"

# A formula may split a series into consecutive blocks by setting this column. It is part of the
# sort key, so switching between block and series windows needs no extra sort.
BLOCK_COLUMN = "_block"

# Window specifications over a symbol's rows, for use in formulas.
SERIES_WINDOW = f"PARTITION BY symbol, _segment ORDER BY {BLOCK_COLUMN}, ts"
BLOCK_WINDOW = f"PARTITION BY symbol, _segment, {BLOCK_COLUMN} ORDER BY ts"


@dataclass(frozen=True, kw_only=True)
class Layer:
    """SQL expressions keyed by column name, in three groups evaluated in field order.

    `in_block` and `in_series` hold expressions over the block and series windows, and `in_row`
    holds row-level expressions. Each may reference columns from earlier groups and layers.
    """

    in_block: Expressions = field(default_factory=dict)
    in_series: Expressions = field(default_factory=dict)
    in_row: Expressions = field(default_factory=dict)

    @classmethod
    def together(cls, *layers: Layer) -> Layer:
        return cls(
            in_block=_merge_expressions(layer.in_block for layer in layers),
            in_series=_merge_expressions(layer.in_series for layer in layers),
            in_row=_merge_expressions(layer.in_row for layer in layers),
        )


@dataclass(frozen=True)
class Formula:
    """Layers that read the current row and up to `before` preceding and `after` following rows.

    Columns whose names start with an underscore are intermediate and are dropped from the result.
    """

    layers: Sequence[Layer]
    before: int = 0
    after: int = 0

    @classmethod
    def together(cls, *formulas: Formula) -> Formula:
        """Merge independent formulas layer by layer."""
        aligned_layers = zip_longest(
            *(formula.layers for formula in formulas), fillvalue=Layer()
        )
        layers = [Layer.together(*parts) for parts in aligned_layers]
        return cls(
            layers, max(f.before for f in formulas), max(f.after for f in formulas)
        )

    def then(self, other: Formula) -> Formula:
        """Chain `other` after this formula, so that it can reference this formula's columns."""
        layers = [*self.layers, *other.layers]
        return Formula(layers, self.before + other.before, self.after + other.after)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the formula's columns to a DataFrame with `symbol`, `_segment` and `ts`."""
        first, *rest = self.layers
        position = Layer(
            in_series={POSITION_COLUMN: f"row_number() OVER ({SERIES_WINDOW}) - 1"}
        )
        groups: list[Expressions] = [{BLOCK_COLUMN: "0"}]
        for layer in (Layer.together(position, first), *rest):
            groups += filter(None, (layer.in_block, layer.in_series, layer.in_row))
        for group in groups:
            df = df.withColumns({name: F.expr(sql) for name, sql in group.items()})
        return df.drop(*(name for group in groups for name in group if name[0] == "_"))


def _merge_expressions(groups: Iterable[Expressions]) -> Expressions:
    merged: dict[str, str] = {}
    for name, expression in (item for group in groups for item in group.items()):
        if merged.setdefault(name, expression) != expression:
            raise ValueError(f"The formulas disagree on {name}; chain them with `then`")
    return merged
