"""Column selection, renaming and row filters, resolved against the schema in one projection."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.text import strip_ws


def _names_in_range(df: DataFrame, first: str, last: str) -> list[str]:
    cols = df.columns
    i, j = cols.index(first), cols.index(last)
    return cols[i : j + 1]


def select_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    front: Sequence[str] = (),
    ranges: Sequence[tuple[str, str]] = (),
    contains: Sequence[str] = (),
    of_type: type | None = None,
    if_present: bool = False,
) -> DataFrame:
    """Keep, drop or reorder columns by name, inclusive name range, substring or type.

    Names are resolved against the schema on the driver, then one ``select``
    is issued, so the scan reads only the kept columns.
    """
    names = list(df.columns) if keep is None and not ranges and not contains and of_type is None else []
    if keep:
        names += [c for c in keep if c in df.columns or not if_present]
    for a, b in ranges:
        names += _names_in_range(df, a, b)
    for sub in contains:
        names += [c for c in df.columns if sub in c]
    if of_type is not None:
        names += [f.name for f in df.schema.fields if isinstance(f.dataType, of_type)]
    seen, ordered = set(), []
    for c in [*front, *names]:
        if c not in seen and c not in drop:
            seen.add(c)
            ordered.append(c)
    return df.select(*[F.col(f"`{c}`") for c in ordered])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename from an explicit map; names not in the map are kept."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def normalize_column_names(df: DataFrame, cols: Sequence[str] | None = None, prefix: str = "", strip: Sequence[str] = ("x000d",)) -> DataFrame:
    """Lower-case, turn white-space runs into ``_``, remove listed fragments and add a prefix.

    Two columns that would end with the same name raise an error instead of
    silently shadowing each other.
    """
    cols = list(cols or df.columns)
    new = {}
    for c in df.columns:
        if c not in cols:
            new[c] = c
            continue
        n = c.lower()
        for s in strip:
            n = n.replace(s, "")
        n = prefix + re.sub(r"\s+", "_", n.strip())
        new[c] = n
    clashes = {v for v in new.values() if list(new.values()).count(v) > 1}
    if clashes:
        raise ValueError(f"normalised names collide: {sorted(clashes)}")
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in new.items()])


def rename_from_crosswalk(df: DataFrame, crosswalk: DataFrame, raw: str = "variable", clean: str = "clean_names", drop_name: str = "Drop") -> DataFrame:
    """Rename columns through a lookup table (one small row per column), dropping those mapped to ``Drop``."""
    # The crosswalk has one row per column header: bounded by the schema width.
    mapping = {strip_name(r[raw]): r[clean] for r in crosswalk.select(raw, clean).collect() if r[raw] is not None}
    cols = []
    for c in df.columns:
        target = mapping.get(strip_name(c), c)
        if target != drop_name:
            cols.append(F.col(f"`{c}`").alias(target))
    return df.select(*cols)


def strip_name(name: str) -> str:
    return name.strip() if isinstance(name, str) else name


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row (one aggregation of counts)."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return df.select(*[F.col(f"`{c}`") for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0])


def derive_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add or replace several columns with built-in expressions in one projection."""
    return df.withColumns(exprs)


def filter_code_prefix(df: DataFrame, col: str, prefixes: Iterable[str]) -> DataFrame:
    """Keep rows whose trimmed code starts with one of the prefixes (anchored pattern)."""
    pattern = "^(" + "|".join(re.escape(p) for p in prefixes) + ")"
    return df.filter(strip_ws(col).rlike(pattern))


def filter_values(df: DataFrame, col: str, values: Iterable, exclude: bool = False) -> DataFrame:
    """IN or NOT IN a list. NOT IN keeps rows whose value is null."""
    cond = F.col(col).isin(list(values))
    return df.filter(~F.coalesce(cond, F.lit(False)) if exclude else cond)


def filter_complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is present."""
    return df.dropna(subset=list(cols))


def filter_any_null(df: DataFrame, pattern: str = ".*") -> DataFrame:
    """Rows with a null in any column whose name matches the pattern."""
    cols = [c for c in df.columns if re.search(pattern, c)]
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(f"`{c}`").isNull()
    return df.filter(cond)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project and de-duplicate (e.g. extract the static rows of a panel)."""
    return df.select(*cols).distinct()


def cast_columns(df: DataFrame, cols: Sequence[str], dtype: str | T.DataType) -> DataFrame:
    """Convert columns; text that does not convert becomes null instead of failing.

    So does text like ``12d``, which a plain cast reads as a number with a type suffix.
    """
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    plain = lambda c: F.when(~F.col(f"`{c}`").rlike(r"\d\.?[dDfF]\s*\z"), F.col(f"`{c}`")) if c in texts and dtype not in ("string", "binary") else F.col(f"`{c}`")
    return df.withColumns({c: plain(c).try_cast(dtype) for c in cols})


def fill_constant(df: DataFrame, cols: Sequence[str], value) -> DataFrame:
    """Replace nulls with a constant (0 for road lengths, the 777 land sentinel)."""
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(value)) for c in cols})


def null_if(df: DataFrame, cols: Sequence[str], sentinel) -> DataFrame:
    """Turn a sentinel value (0 for unknown height, 777) into null."""
    return df.withColumns({c: F.when(F.col(f"`{c}`") != F.lit(sentinel), F.col(f"`{c}`")) for c in cols})


def flag_and_mask(df: DataFrame, witness: str, flag: str, cols: Sequence[str] = ()) -> DataFrame:
    """Flag rows whose witness column is null; blank the listed columns on flagged rows."""
    f = F.col(witness).isNull().cast("int")
    out = df.withColumn(flag, f)
    return out.withColumns({c: F.when(F.col(flag) == 0, F.col(f"`{c}`")) for c in cols})


def row_sum(df: DataFrame, groups: dict[str, Sequence[str]], skip_nulls: bool = True) -> DataFrame:
    """Sum across columns per named group; nulls count as 0 unless ``skip_nulls`` is false."""
    exprs = {}
    for name, cols in groups.items():
        terms = [F.coalesce(F.col(f"`{c}`"), F.lit(0)) if skip_nulls else F.col(f"`{c}`") for c in cols]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        exprs[name] = total
    return df.withColumns(exprs)


def split_point_text(df: DataFrame, col: str, x: str = "Lon", y: str = "Lat") -> DataFrame:
    """Parse ``c(x, y)`` text into two doubles."""
    inner = F.regexp_replace(F.col(col), r"^\s*c\(|\)\s*$", "")
    return df.withColumns({
        x: strip_ws(F.split_part(inner, F.lit(","), F.lit(1))).try_cast("double"),
        y: strip_ws(F.split_part(inner, F.lit(","), F.lit(2))).try_cast("double"),
    })


def round_columns(df: DataFrame, cols: Sequence[str], digits: int = 1) -> DataFrame:
    """Round for reports with halves to even (``bround``)."""
    return df.withColumns({c: F.bround(F.col(f"`{c}`"), digits) for c in cols})
