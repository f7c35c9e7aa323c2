"""User-supplied value processors and record stages.

A field processor is a ``Column -> Column`` function applied to every match
of a field, left to right; NULL results are dropped and list results are
flattened, then a reducer turns the list into the field value.  Record
stages are ``DataFrame -> DataFrame`` functions run in ascending priority.
Both stay native as long as the user functions are built from Spark
expressions; an opaque Python function is wrapped in ``PythonValues``, which
runs it over the whole match list in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from crawlkit.functions.text import first_non_empty


@dataclass(frozen=True)
class PythonValues:
    """An opaque per-value Python function, run over a whole match list in Arrow batches.

    Spark's higher-order functions cannot call Python, so such a function is
    applied by one ``pandas_udf`` to the list column: NULL matches are
    skipped, NULL results are dropped and, with ``returns_list``, list
    results are flattened.  Values
    come back as text.  Prefer a ``Column -> Column`` function where one can
    be written; this is the slow path.
    """

    fn: Callable[[str], object]
    returns_list: bool = False

    def column(self, matches: Column) -> Column:
        fn, flat = self.fn, self.returns_list

        def run(lists: pd.Series) -> pd.Series:
            out = []
            for values in lists:
                if values is None:
                    out.append(None)
                    continue
                kept: list[str] = []
                for v in values:
                    if v is None:
                        continue
                    r = fn(v)
                    if r is None:
                        continue
                    if flat:
                        kept.extend(str(x) for x in r if x is not None)
                    else:
                        kept.append(str(r))
                out.append(kept)
            return pd.Series(out)

        return pandas_udf(run, "array<string>")(matches)


ValueFn = Callable[[Column], Column]
Reducer = Callable[[Column], Column]
Stage = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FieldProcessors:
    """Processors of one field: per-value functions in order, then a reducer."""

    source: str
    functions: Sequence[ValueFn] = field(default_factory=tuple)
    reducer: Reducer | None = first_non_empty
    returns_lists: Sequence[bool] = field(default_factory=tuple)


def run_value_functions(matches: Column, functions: Sequence[ValueFn], returns_lists: Sequence[bool] = ()) -> Column:
    """Apply each function to every element; drop NULL results; flatten list results."""
    a = matches
    for i, fn in enumerate(functions):
        if isinstance(fn, PythonValues):
            a = fn.column(a)
            continue
        a = F.transform(a, fn)
        if i < len(returns_lists) and returns_lists[i]:
            a = F.flatten(F.transform(a, lambda x: F.coalesce(x, F.array().cast("array<string>"))))
        a = F.filter(a, lambda x: x.isNotNull())
    return a


def apply_field_processors(df: DataFrame, fields: dict[str, FieldProcessors], keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` plus one column per entry of ``fields``, processed and reduced."""
    cols = [F.col(c) for c in keep]
    for name, spec in fields.items():
        values = run_value_functions(F.col(spec.source), spec.functions, spec.returns_lists)
        cols.append((spec.reducer(values) if spec.reducer else values).alias(name))
    return df.select(*cols)


def apply_record_stages(df: DataFrame, stages: Sequence[tuple[int, Stage]]) -> DataFrame:
    """Run record stages over ``df`` in ascending priority (stable for equal priorities)."""
    for _, stage in sorted(stages, key=lambda s: s[0]):
        df = df.transform(stage)
    return df
