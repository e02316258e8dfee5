"""Agency names that differ by a slip of spelling.

Two edits change at most two of three pieces of a name, so one piece of the shorter name stands unchanged in the
longer one, at most two places off.  Each name is cut into three pieces; the names that hold a piece at such a place
are found by joining on the piece itself, and only they are compared letter by letter.  No pair is missed, and the
work grows with the names that share a third of their text at the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitledger.functions.text import WHITE_SPACE_CHARS, is_blank, strip_ws
from admitledger.session import materialize
from admitledger.sources.extracts import read_table

EDITS = 2
PIECES = EDITS + 1


def _occurrences(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(name, code) wherever a row names an agency; copies of a row count once."""
    columns = sorted({c for pair in pairs for c in pair})
    once = rows.select("source_file", "source_row", *columns).distinct()
    named = once.select(F.inline(F.array(*[F.struct(F.col(n).alias("name"), F.col(c).alias("code")) for n, c in pairs])))
    tidy = F.lower(F.regexp_replace(strip_ws("name"), f"[{WHITE_SPACE_CHARS}]+", " "))
    return named.where(~is_blank("name")).select(
        tidy.alias("name"), F.when(~is_blank("code"), F.upper(strip_ws("code"))).alias("code"))


def similar_names(names: DataFrame) -> DataFrame:
    """(name_a, name_b, edits) of all different ``name`` values that one or two edits make equal."""
    size, piece = F.length("name"), F.col("piece")
    # piece p of a name of n letters covers the places from n * p // 3 on
    start, stop = F.floor(F.col("n") * piece / PIECES), F.floor(F.col("n") * (piece + 1) / PIECES)
    pieces = F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1)))
    held = names.select("name", size.alias("n")).withColumn("piece", pieces).select(
        F.col("name").alias("short"), "n", "piece",
        F.substring("name", (start + 1).cast("int"), (stop - start).cast("int")).alias("text"))
    probes = (names.select("name", size.alias("size"))
              .withColumn("n", F.explode(F.sequence(F.greatest(F.col("size") - EDITS, F.lit(1)), "size")))
              .withColumn("piece", pieces)
              .withColumn("at", F.explode(F.sequence((start - EDITS).cast("int"), (start + EDITS).cast("int"))))
              .where((F.col("at") >= 0) & (F.col("at") + stop - start <= F.col("size")))
              .select(F.col("name").alias("long"), "n", "piece",
                      F.substring("name", F.col("at") + 1, (stop - start).cast("int")).alias("text")).distinct())
    a, b = F.least("short", "long"), F.greatest("short", "long")
    near = F.levenshtein("short", "long", EDITS)
    return held.join(probes, ["n", "piece", "text"]).where((F.col("short") != F.col("long")) & (near >= 0)).select(
        a.alias("name_a"), b.alias("name_b"), near.alias("edits")).distinct()


def agency_name_variants(apps: DataFrame, agents: DataFrame) -> DataFrame:
    """Pairs of similar agency names, how often each is used, and whether some agent code occurs with both."""
    seen = _occurrences(apps, ("agency_name", "agency_code")).unionAll(_occurrences(
        agents, ("agency_assisting_application", "agent_code_agency_assisting_application"),
        ("post_app_agent", "agent_code_post_app")))
    counted = materialize(seen.groupBy("name", "code").agg(F.count("*").alias("uses")), "agency-names")
    uses = counted.groupBy("name").agg(F.sum("uses").alias("uses"))
    pairs = materialize(similar_names(uses.select("name")), "agency-names")
    codes = counted.where(F.col("code").isNotNull())
    common = (pairs.join(codes.select(F.col("name").alias("name_a"), "code"), "name_a")
              .join(codes.select(F.col("name").alias("name_b"), "code"), ["name_b", "code"])
              .select("name_a", "name_b", F.lit(True).alias("common")).distinct())
    return (pairs.join(uses.select(F.col("name").alias("name_a"), F.col("uses").alias("uses_a")), "name_a")
            .join(uses.select(F.col("name").alias("name_b"), F.col("uses").alias("uses_b")), "name_b")
            .join(common, ["name_a", "name_b"], "left")
            .select("name_a", "name_b", "edits", "uses_a", "uses_b", F.coalesce("common", F.lit(False)).alias("common_code")))


def agency_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return agency_name_variants(read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "agent_links"))


AGENCY_NAME_VARIANTS_SQL = r"""
WITH apps AS (SELECT DISTINCT source_file, source_row, agency_name, agency_code FROM applications),
links AS (SELECT DISTINCT source_file, source_row, agency_assisting_application, agent_code_agency_assisting_application,
                 post_app_agent, agent_code_post_app FROM agent_links),
named(name, code) AS (
    SELECT agency_name, agency_code FROM apps
    UNION ALL SELECT agency_assisting_application, agent_code_agency_assisting_application FROM links
    UNION ALL SELECT post_app_agent, agent_code_post_app FROM links),
tidy AS (SELECT lower(regexp_replace(trim(name), '\s+', ' ', 'g')) AS name, upper(trim(code)) AS code
         FROM named WHERE trim(name) NOT IN ('', '--')),
uses AS (SELECT name, count(*) AS n, list(DISTINCT code) FILTER (code NOT IN ('', '--')) AS codes FROM tidy GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name)::INT AS edits, a.n AS uses_a, b.n AS uses_b,
       coalesce(list_has_any(a.codes, b.codes), false) AS common_code
FROM uses a JOIN uses b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2
                        AND levenshtein(a.name, b.name) <= 2
"""
