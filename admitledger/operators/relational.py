"""Filters, first-row deduplication and the report's left joins.

Design notes for scale:

* ``dedupe_first`` is an aggregation (``min`` of a struct led by the ordering
  columns), not a window.  Spark aggregates partially on the map side, so a
  hot key (the null student number, a student with thousands of CRM rows)
  reaches the shuffle as one row per map partition.
* ``join_agents`` and ``join_fee_metrics`` both join on the student number with
  plain equality, so the applications side is shuffled once and the second
  join reuses that partitioning.  The null-key agent row (at most one row, by
  construction of the dedupe) is attached to null-id applications through a
  broadcast hash join on a boolean key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitledger.functions.calendar import academic_year, academic_year_short, in_cohort
from admitledger.rules import (
    AGENT_FIELDS,
    CHARGE_TRANSACTION,
    DEDUCTION_SPONSOR,
    ENROLLED_STATUS,
)

ORDER_COLUMNS = ("source_file", "source_row")


# ---------------------------------------------------------------- filters

def filter_enrolled_fees(fees: DataFrame, status: str = ENROLLED_STATUS) -> DataFrame:
    """Ledger lines whose enrolment status is exactly 'EN' (null fails)."""
    return fees.where(F.col("enrolment_status") == F.lit(status))


def filter_deduction_lines(fees: DataFrame) -> DataFrame:
    """Charge lines ('T') sponsored by a deduction ('DET') for enrolled students ('EN')."""
    return fees.where((F.col("transaction_type") == F.lit(CHARGE_TRANSACTION))
                      & (F.col("sponsor_code") == F.lit(DEDUCTION_SPONSOR))
                      & (F.col("enrolment_status") == F.lit(ENROLLED_STATUS)))


def filter_cohort(apps: DataFrame, cohort: str = "2023-24", start_month: int = 8,
                  date_col: str = "application_date", status_col: str = "registration_code",
                  status: str = ENROLLED_STATUS) -> DataFrame:
    """Applications registered 'EN' whose 'YYYY-YY' academic year equals ``cohort``.

    The year test is a date range on the application date, so Parquet can
    skip row groups outside it.
    """
    return apps.where((F.col(status_col) == F.lit(status))
                      & in_cohort(date_col, cohort, start_month))


def filter_cohort_short(apps: DataFrame, cohort: str = "23-24", start_month: int = 7,
                        date_col: str = "application_date", status_col: str = "registration_code",
                        status: str = ENROLLED_STATUS) -> DataFrame:
    """Applications registered 'EN' whose 'YY-YY' academic year label equals ``cohort``.

    A two-digit label matches the same year in every century, so the test is
    on the label itself.
    """
    return apps.where((F.col(status_col) == F.lit(status))
                      & (academic_year_short(date_col, start_month) == F.lit(cohort)))


def label_years(apps: DataFrame, start_month: int = 8) -> DataFrame:
    return apps.withColumn("academic_year", academic_year("application_date", start_month))


# ---------------------------------------------------------------- dedupe

def dedupe_first(df: DataFrame, key: str, fields: Sequence[str],
                 order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per ``key`` (null is one key): the first row by ``order``, whatever its fields.

    Exact copies are equal, so whichever copy wins gives the same row.
    Output columns: ``key``, ``fields``, then ``order``.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in (*order, *fields)])
    first = F.min(packed).alias("_first")
    return (df.groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in (*fields, *order)]))


def dedupe_agents(agents: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """First CRM row per student (and per ``extra_keys``, such as a request)."""
    if not extra_keys:
        return dedupe_first(agents, "banner_id", AGENT_FIELDS)
    packed = F.struct(*[F.col(c).alias(c) for c in (*ORDER_COLUMNS, *AGENT_FIELDS)])
    return (agents.groupBy(*extra_keys, "banner_id").agg(F.min(packed).alias("_first"))
            .select(*extra_keys, "banner_id",
                    *[F.col(f"_first.{c}").alias(c) for c in (*AGENT_FIELDS, *ORDER_COLUMNS)]))


# ---------------------------------------------------------------- joins

SPLIT = "_split"


def with_split(df: DataFrame, id_col: str) -> DataFrame:
    """Add the second join key: 0, or a hash of the row's place for a null id.

    Null ids match nothing, yet a join on the id alone sends all of them to one task.
    """
    if SPLIT in df.columns:
        return df
    place = [c for c in ORDER_COLUMNS if c in df.columns] or df.columns
    return df.withColumn(SPLIT, F.when(F.col(id_col).isNull(), F.xxhash64(*place)).otherwise(F.lit(0).cast("bigint")))


def _no_split(key: str) -> Column:
    """0 for every key, in a form that stays a join key."""
    return F.pmod(F.xxhash64(key), F.lit(1).cast("bigint"))


def _equal_keys(left: DataFrame, right: DataFrame, pairs) -> Column:
    cond = None
    for lk, rk in pairs:
        term = left[lk] == right[rk]
        cond = term if cond is None else cond & term
    return cond


def join_agents(apps: DataFrame, agents_first: DataFrame, fields: Sequence[str] = AGENT_FIELDS,
                match_null_keys: bool = True, id_col: str = "id",
                extra_keys: Sequence[str] = (), tap=None) -> DataFrame:
    """Left-join each application to its deduplicated agent row on id = banner_id.

    Every application is kept.  With ``match_null_keys`` a null id takes the
    agent row whose banner_id is null, as the established report does.
    ``agents_first`` must hold one row per key (see :func:`dedupe_agents`).
    ``tap(stage, df)`` may wrap the keyed and the null-key agent rows, whose
    row counts add up to the deduplicated agent count.
    """
    tap = tap or (lambda _name, df: df)
    right = agents_first.select(*extra_keys, F.col("banner_id").alias("_agent_key"), *fields)
    matched = tap("agents_deduplicated_keyed", right.where(F.col("_agent_key").isNotNull()))
    pairs = [(k, k) for k in extra_keys] + [(id_col, "_agent_key")]
    right_named = matched.select(*[F.col(k).alias(f"_rk_{k}") for k in extra_keys],
                                 "_agent_key", _no_split("_agent_key").alias("_right_split"), *fields)
    split_here = [SPLIT] if SPLIT not in apps.columns else []
    apps = with_split(apps, id_col)
    cond = _equal_keys(apps, right_named, [(lk, f"_rk_{rk}" if rk in extra_keys else rk)
                                           for lk, rk in pairs] + [(SPLIT, "_right_split")])
    out = apps.join(right_named, cond, "left").drop("_agent_key", "_right_split", *split_here,
                                                    *[f"_rk_{k}" for k in extra_keys])
    if not match_null_keys:
        return out
    null_row = tap("agents_deduplicated_null", right.where(F.col("_agent_key").isNull()))
    return _with_null_key_row(out, null_row, "_agent_key", id_col, fields, extra_keys)


def _with_null_key_row(df: DataFrame, null_row: DataFrame, key: str, id_col: str, fields: Sequence[str],
                       extra_keys: Sequence[str] = ()) -> DataFrame:
    """Give rows with a null id the ``fields`` of ``null_row``, which holds one row (per ``extra_keys``).

    Without extra keys the row is broadcast, so null ids need no shuffle of their own.
    """
    named = null_row.select(*[F.col(k).alias(f"_nk_{k}") for k in extra_keys], F.col(key).isNull().alias("_null_key"),
                            *[F.col(f).alias(f"_null_{f}") for f in fields])
    keyed = df.withColumn("_is_null_id", F.col(id_col).isNull())
    cond = keyed["_is_null_id"] == named["_null_key"]
    for k in extra_keys:
        cond = cond & (keyed[k] == named[f"_nk_{k}"])
    joined = keyed.join(named if extra_keys else F.broadcast(named), cond, "left")
    return joined.select(*[F.when(F.col("_is_null_id"), F.col(f"_null_{c}")).otherwise(F.col(c)).alias(c) if c in fields
                           else F.col(c) for c in df.columns])


def join_fee_metrics(df: DataFrame, metrics: DataFrame, id_col: str = "id", key: str = "student_id",
                     extra_keys: Sequence[str] = (), match_null_keys: bool = False) -> DataFrame:
    """Left-join per-student metrics on id = student_id.

    A null id never matches, unless ``match_null_keys`` gives it the metrics of the null student number.
    """
    fields = [c for c in metrics.columns if c != key and c not in extra_keys]
    right = metrics.select(*[F.col(k).alias(f"_rk_{k}") for k in extra_keys],
                           F.col(key).alias("_metric_key"), _no_split(key).alias("_right_split"), *fields)
    split_here = [SPLIT] if SPLIT not in df.columns else []
    df = with_split(df, id_col)
    cond = _equal_keys(df, right, [(k, f"_rk_{k}") for k in extra_keys] + [(id_col, "_metric_key"), (SPLIT, "_right_split")])
    out = df.join(right, cond, "left").drop("_metric_key", "_right_split", *split_here, *[f"_rk_{k}" for k in extra_keys])
    if not match_null_keys:
        return out
    return _with_null_key_row(out, metrics.where(F.col(key).isNull()), key, id_col, fields, extra_keys)


def zero_as_null(column: str) -> Column:
    """A student number in which 0 and null are one key, written as null: joins spread null keys over all tasks."""
    return F.nullif(F.col(column), F.lit(0).cast("bigint")).alias(column)


#: Pieces of a hot key that one task's share of rows is cut into, so that hashing deals them out evenly.
PIECES_PER_TASK = 16
PIECE = "_piece"


def hot_keys(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """(hot, pieces) of the keys that hold more than half of one task's share of ``rows``.

    A frequent-items sketch finds them in one pass.  They are at most two for each task, whatever the data.
    """
    counted = rows.agg(F.expr(f"approx_top_k({key}, {2 * tasks}, {20 * tasks})").alias("top"), F.count(key).alias("n"))
    return counted.select("n", F.inline("top")).where(F.col("count") * 2 * tasks > F.col("n")).select(
        F.col("item").alias("hot"), F.ceil(F.col("count") * tasks * PIECES_PER_TASK / F.col("n")).cast("int").alias("pieces"))


def in_pieces(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add the piece of its key that each row belongs to: 0 but for hot keys."""
    return rows.join(F.broadcast(hot), rows[key] == hot["hot"], "left").withColumn(
        PIECE, F.coalesce(F.pmod(F.xxhash64(*rows.columns), F.col("pieces").cast("bigint")), F.lit(0).cast("bigint"))).drop("hot", "pieces")


def join_fee_lines(apps: DataFrame, lines: DataFrame, id_col: str = "id", key: str = "student_id") -> DataFrame:
    """Fan each application out over its student's ledger lines (left join, null never matches).

    The lines of an account with a large share of the ledger are dealt out in pieces, which its applications meet one
    by one; applications without a number are spread as well.
    """
    lines = lines.where(F.col(key).isNotNull())
    tasks = int(apps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(lines, key, min(tasks, 10_000))
    dealt = in_pieces(lines, key, hot).withColumnRenamed(PIECE, "_line_piece")
    alone = F.when(F.col(id_col).isNull(), F.xxhash64(*apps.columns)).otherwise(F.lit(0).cast("bigint"))
    asking = apps.join(F.broadcast(hot), apps[id_col] == hot["hot"], "left").withColumn(PIECE, F.explode(F.when(
        F.col("hot").isNotNull(), F.sequence(F.lit(0).cast("bigint"), F.col("pieces").cast("bigint") - 1)).otherwise(F.array(alone))))
    joined = asking.join(dealt, (asking[id_col] == dealt[key]) & (asking[PIECE] == dealt["_line_piece"]), "left")
    # a hot key has lines by definition, so where one of its pieces has none nothing is lost
    return joined.where(F.col("hot").isNull() | F.col("_line_piece").isNotNull()).drop("hot", "pieces", PIECE, "_line_piece")


def fill_money_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null amounts with zero, keeping their decimal type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in columns
                           if c in types})
