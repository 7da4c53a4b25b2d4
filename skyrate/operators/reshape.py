"""Reshaping operators: flatten, unpivot, split lists into rows.

All are single narrow projections (``Project``, ``Expand`` or ``Generate``)
with no shuffle, so they pipeline inside one code-generated stage and scale
linearly with the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrate.functions.text import split_literal


def _flat_columns(field_type: T.DataType, path: list[str], sep: str) -> list[tuple[str, Column]]:
    out: list[tuple[str, Column]] = []
    if isinstance(field_type, T.StructType):
        for field in field_type.fields:
            out.extend(_flat_columns(field.dataType, path + [field.name], sep))
        return out
    column = F.col(f"`{path[0]}`")
    for name in path[1:]:
        column = column.getField(name)
    return [(sep.join(path), column)]


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift every struct leaf to a top-level column named ``a_b_c``, depth first.

    Arrays and maps pass through unchanged; a NULL struct gives NULL leaves.
    Two flattened names that collide raise ``ValueError`` instead of silently
    shadowing each other.
    """
    pairs: list[tuple[str, Column]] = []
    for field in df.schema.fields:
        pairs.extend(_flat_columns(field.dataType, [field.name], sep))
    seen: set[str] = set()
    for name, _ in pairs:
        if name in seen:
            raise ValueError(f"flattened column name {name!r} occurs twice")
        seen.add(name)
    return df.select(*[c.alias(n) for n, c in pairs])


def struct_to_rows(
    df: DataFrame,
    id_col: str,
    struct_col: str,
    name_col: str = "name",
    value_col: str = "value",
    drop_nulls: bool = False,
) -> DataFrame:
    """One ``(id, name, value)`` row per direct field of a struct, in field order.

    NULL values are kept, even for a NULL struct, so the output has rows x
    fields rows unless ``drop_nulls``. Values are cast to text when the fields
    have different types. A ``MapType`` column is exploded instead (a NULL
    map gives no rows, since its keys are unknown).
    """
    dtype = df.schema[struct_col].dataType
    if isinstance(dtype, T.MapType):
        out = df.select(id_col, F.explode(F.col(struct_col)).alias(name_col, value_col))
    else:
        if not isinstance(dtype, T.StructType):
            raise TypeError(f"{struct_col} is {dtype.simpleString()}, not a struct or map")
        if not dtype.fields:
            return df.select(id_col, F.lit(None).cast("string").alias(name_col), F.lit(None).cast("string").alias(value_col)).where("false")
        types = {f.dataType for f in dtype.fields}
        cast_to = None if len(types) == 1 else "string"
        values = []
        for f in dtype.fields:
            value = F.col(struct_col).getField(f.name)
            values.append((value.cast(cast_to) if cast_to else value).alias(f.name))
        wide = df.select(F.col(id_col), *values)
        out = wide.unpivot([id_col], [f.name for f in dtype.fields], name_col, value_col)
    if drop_nulls:
        out = out.where(F.col(value_col).isNotNull())
    return out


def delimited_to_rows(
    df: DataFrame,
    id_col: str,
    list_col: str,
    delimiter: str,
    value_col: str = "value",
    drop_tokens: Iterable[str] = (),
) -> DataFrame:
    """One ``(id, token)`` row per piece of a delimited text.

    The delimiter is literal. Pieces are untrimmed and not de-duplicated; a
    NULL list gives no row and '' gives one '' row.
    """
    out = df.select(F.col(id_col), F.explode(split_literal(F.col(list_col), delimiter)).alias(value_col))
    drop = list(drop_tokens)
    if drop:
        out = out.where(~F.col(value_col).isin(drop))
    return out


def unpivot_columns(
    df: DataFrame,
    exclude: Sequence[str],
    name_col: str,
    value_col: str,
    value_expr=None,
) -> DataFrame:
    """Melt every column not in ``exclude`` into name/value rows, NULLs kept.

    ``value_expr`` maps each melted column to the value written (for example a
    strict boolean cast); it runs before the melt so the values share a type.
    """
    melted = [c for c in df.columns if c not in set(exclude)]
    prepared = df.select(
        *[F.col(f"`{c}`") for c in exclude],
        *[(value_expr(F.col(f"`{c}`")) if value_expr else F.col(f"`{c}`")).alias(c) for c in melted],
    )
    return prepared.unpivot(list(exclude), melted, name_col, value_col)


def regex_match_rows(df: DataFrame, col: str, pattern: str, group: int, out_col: str) -> DataFrame:
    """Keep rows whose column matches ``pattern`` and add group ``group`` of the match.

    Rows without a match are dropped, as a set-returning regex match does.
    """
    return df.where(F.col(col).rlike(pattern)).withColumn(out_col, F.regexp_extract(F.col(col), pattern, group))
