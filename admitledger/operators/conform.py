"""Schema conformance: choosing, padding, renaming and ordering columns.

All of these decide on the DataFrame's schema on the driver and emit one
projection; Catalyst collapses consecutive projections, so chaining them
costs nothing at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitledger.functions.text import is_blank, normalise_header


class MissingColumnsError(ValueError):
    """Raised when required columns are absent; the message names all of them."""

    def __init__(self, missing: Sequence[str], context: str = ""):
        self.missing = list(missing)
        where = f" in {context}" if context else ""
        super().__init__(f"Missing required columns{where}: {', '.join(self.missing)}")


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _c(name: str):
    return F.col(_q(name))


def select_available(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Keep the wanted columns that exist, in wanted order; absent ones are skipped."""
    present = set(df.columns)
    return df.select(*[_c(c) for c in wanted if c in present])


def require_columns(df: DataFrame, required: Iterable[str], context: str = "") -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing, context)


def select_required(df: DataFrame, required: Sequence[str], context: str = "") -> DataFrame:
    """Keep the required columns, failing with every missing name when any is absent."""
    require_columns(df, required, context)
    return df.select(*[_c(c) for c in required])


class Projection:
    """An ordered list of (name, Column, type) built without asking Spark to re-analyse.

    Conformance steps edit the list; :meth:`apply` emits one ``select``.  This
    keeps driver-side planning time flat however many steps a report chains.
    """

    def __init__(self, items):
        self.items = list(items)

    @classmethod
    def of(cls, df: DataFrame) -> "Projection":
        return cls((n, _c(n), t) for n, t in df.dtypes)

    @property
    def names(self) -> list[str]:
        return [n for n, _, _ in self.items]

    def type_of(self, name: str) -> str:
        return next(t for n, _, t in self.items if n == name)

    def expr(self, name: str):
        return next(e for n, e, _ in self.items if n == name)

    def put(self, name: str, expr, typ: str) -> "Projection":
        """Replace a column in place, or append it when new."""
        if name in self.names:
            self.items = [(name, expr, typ) if n == name else (n, e, t) for n, e, t in self.items]
        else:
            self.items.append((name, expr, typ))
        return self

    def rename(self, old: str, new: str) -> "Projection":
        self.items = [(new, e, t) if n == old else (n, e, t) for n, e, t in self.items]
        return self

    def drop(self, *names: str) -> "Projection":
        gone = set(names)
        self.items = [(n, e, t) for n, e, t in self.items if n not in gone]
        return self

    def apply(self, df: DataFrame) -> DataFrame:
        return df.select(*[e.alias(n) for n, e, _ in self.items])


def pad_columns(df: DataFrame, columns: Iterable[str], value: str | None = "--",
                types: dict | None = None) -> DataFrame:
    """Add absent columns: text columns get ``value``, typed ones a null of their type."""
    return pad_projection(Projection.of(df), columns, value, types).apply(df)


def pad_projection(p: Projection, columns: Iterable[str], value: str | None = "--",
                   types: dict | None = None) -> Projection:
    types = types or {}
    for c in columns:
        if c in p.names:
            continue
        t = types.get(c, "string")
        if t == "string":
            p.put(c, F.lit(value).cast("string"), "string")
        else:
            p.put(c, F.lit(None).cast(t), t)
    return p


def rename_columns(df: DataFrame, mapping: dict | Sequence[tuple[str, str]],
                   trim_headers: bool = False) -> DataFrame:
    """Rename by map, ignoring absent sources; optionally trim headers first."""
    pairs = dict(mapping.items() if isinstance(mapping, dict) else mapping)
    cols = []
    for c in df.columns:
        name = c.strip() if trim_headers else c
        cols.append(_c(c).alias(pairs.get(name, name)))
    return df.select(*cols)


def rename_keep_target(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Trim headers, then rename by map.  An existing target wins and its source is dropped."""
    return keep_target_projection(Projection.of(df), mapping).apply(df)


def keep_target_projection(p: Projection, mapping: Sequence[tuple[str, str]]) -> Projection:
    """Each output name belongs to the column that has it already, else to the first one mapped to it."""
    target_of = {source: target for source, target in mapping if source != target}
    columns = [(name.strip(), expr, kind) for name, expr, kind in p.items]
    owner = {name: name for name, _, _ in columns}
    for name, _, _ in columns:
        owner.setdefault(target_of.get(name, name), name)
    return Projection((target_of.get(name, name), expr, kind) for name, expr, kind in columns
                      if owner[target_of.get(name, name)] == name)


def rename_coalesce(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Apply an ordered header map on normalised names, merging sources into existing targets.

    Names compare after trimming, collapsing runs of white space and '_' and
    folding case.  Source only: renamed.  Target only: respelled.  Both: each
    blank target cell takes the source's value, then the source is dropped.
    Column types are kept, except that a merge of different types yields text.
    """
    return coalesce_projection(Projection.of(df), mapping).apply(df)


def coalesce_projection(p: Projection, mapping: Sequence[tuple[str, str]]) -> Projection:
    """One expression per output column, over the columns that feed it in order of preference."""
    feeds = {normalise_header(name): [i] for i, (name, _, _) in enumerate(p.items)}
    spelling: dict[int, str] = {}
    for source, target in ((normalise_header(s), t) for s, t in mapping):
        key = normalise_header(target)
        if source != key:
            feeds[key] = feeds.get(key, []) + feeds.pop(source, [])
        if feeds.get(key):
            spelling[feeds[key][0]] = target
    merged = {chain[0]: chain for chain in feeds.values() if chain}
    absorbed = {i for chain in merged.values() for i in chain[1:]}
    return Projection((spelling.get(i, name.strip()), *_first_filled([p.items[k] for k in merged.get(i, [i])]))
                      for i, (name, _, _) in enumerate(p.items) if i not in absorbed)


def _first_filled(columns: Sequence[tuple]) -> tuple:
    """Value and type of the first column that is not blank; the last one's value if all are."""
    kinds = {kind for _, _, kind in columns}
    kind = kinds.pop() if len(kinds) == 1 else "string"
    *preferred, value = [expr if len(columns) == 1 or not kinds else expr.cast("string") for _, expr, _ in columns]
    for expr in reversed(preferred):
        value = F.when(is_blank(expr), value).otherwise(expr)
    return value, kind


def column_fallback(df: DataFrame, targets: Sequence[tuple[str, Sequence[str]]],
                    null_type: str = "string") -> DataFrame:
    """Create each target from the first candidate column that exists (not the first non-null).

    Candidates include the target itself; with none present the target is null.
    """
    return fallback_projection(Projection.of(df), targets, null_type).apply(df)


def fallback_projection(p: Projection, targets: Sequence[tuple[str, Sequence[str]]],
                        null_type: str = "string") -> Projection:
    present = p.names
    chosen = []
    for target, candidates in targets:
        pick = next((c for c in candidates if c in present), None)
        if pick is None:
            chosen.append((target, F.lit(None).cast(null_type), null_type))
        else:
            chosen.append((target, p.expr(pick), p.type_of(pick)))
    p.drop(*[t for t, _, _ in chosen])
    p.items.extend(chosen)
    return p


def arrange_columns(df: DataFrame, front: Sequence[str], drop: Sequence[str] = ()) -> DataFrame:
    """Move ``front`` columns first (absent ones skipped), then drop helper columns."""
    return arrange_projection(Projection.of(df), front, drop).apply(df)


def arrange_projection(p: Projection, front: Sequence[str], drop: Sequence[str] = ()) -> Projection:
    lead = [c for c in front if c in p.names]
    order = {n: i for i, n in enumerate(lead)}
    p.items = ([item for n in lead for item in p.items if item[0] == n]
               + [item for item in p.items if item[0] not in order])
    return p.drop(*drop)


# ---------------------------------------------------------------- narrowing

_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}
_BOUNDS = (("tinyint", -128, 127), ("smallint", -32768, 32767), ("int", -2147483648, 2147483647))


def narrow_profile(df: DataFrame, category_ratio: float = 0.5) -> DataFrame:
    """Profile every column and choose the smallest storage type that holds its values.

    Columns: column_name, rows, distinct_values, target_type.  Integers take
    the first of tinyint, smallint and int whose bounds strictly contain the
    minimum and maximum (bigint otherwise; tinyint when all null).  Text is
    'category' when distinct/rows is below ``category_ratio``.

    Distinct counts are exact: the table is unpivoted to (column, value) pairs
    and deduplicated with a partial aggregation, so no single task holds a
    column's values.
    """
    dtypes = dict(df.dtypes)
    columns = list(df.columns)
    int_cols = [c for c in columns if dtypes[c] in _INTEGER_TYPES]
    stats_exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(int_cols):
        stats_exprs += [F.min(_c(c)).alias(f"_min{i}"), F.max(_c(c)).alias(f"_max{i}")]
    stats = df.agg(*stats_exprs)

    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.column_name", "p.value")
    distinct = (pairs.where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))

    names = F.array(*[F.lit(c) for c in columns])
    base = stats.select(F.col("_rows").alias("rows"), F.explode(names).alias("column_name"),
                        *[F.col(f"_min{i}") for i in range(len(int_cols))],
                        *[F.col(f"_max{i}") for i in range(len(int_cols))])
    joined = base.join(distinct, "column_name", "left").withColumn(
        "distinct_values", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint"))

    target = None
    for c in columns:
        t = dtypes[c]
        if t in _INTEGER_TYPES:
            i = int_cols.index(c)
            lo, hi = F.col(f"_min{i}"), F.col(f"_max{i}")
            choice = F.when(lo.isNull(), F.lit("tinyint"))
            for name, low, high in _BOUNDS:
                choice = choice.when((lo > F.lit(low)) & (hi < F.lit(high)), F.lit(name))
            choice = choice.otherwise(F.lit("bigint"))
        elif t == "string":
            ratio = F.try_divide(F.col("distinct_values"), F.col("rows"))
            choice = F.when(ratio < F.lit(category_ratio), F.lit("category")).otherwise(F.lit("string"))
        elif t in ("double", "float"):
            choice = F.lit("float")
        else:
            choice = F.lit(t)
        cond = F.col("column_name") == F.lit(c)
        target = F.when(cond, choice) if target is None else target.when(cond, choice)
    order = F.array_position(names, F.col("column_name"))
    return (joined.select("column_name", F.col("rows").cast("bigint").alias("rows"),
                          "distinct_values", target.alias("target_type"), order.alias("_pos"))
            .orderBy("_pos").drop("_pos"))


def apply_narrowing(df: DataFrame, profile_rows: Iterable) -> DataFrame:
    """Cast a table to chosen storage types; 'category' is stored as dictionary-encoded text."""
    chosen = {r["column_name"]: r["target_type"] for r in profile_rows}
    out = []
    for c in df.columns:
        t = chosen.get(c)
        if t in ("tinyint", "smallint", "int", "bigint", "float"):
            out.append(_c(c).cast(t).alias(c))
        else:
            out.append(_c(c))
    return df.select(*out)
