"""Order-dependent operators that stay exact when one key holds most rows.

A window partitioned by the key alone sends a hot key's whole history to one
task.  These operators first range-partition the rows by key and order, so a
hot key is spread over as many ranges as its rows need, however short the time
they span.  Each range is solved with a window of its own, and the answer that
crosses a range's edge comes from a summary (one row per key and range)
scanned in range order.  Every row of an earlier range precedes every row of a
later one, so the result equals that of the single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.session import checkpoint_dir

_RANGE = "_range"


def in_ranges(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``_range``: the number of the row's range in (key, order); equal rows share a range.

    Spark samples the rows to find the ranges' bounds and sizes the ranges as
    it sizes any shuffle partition.  The result is checkpointed, so every later
    step sees the same ranges.
    """
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*key, *order).withColumn(_RANGE, F.spark_partition_id()).checkpoint()


def previous_row(df: DataFrame, key: list[str], order: list[str], carry: list[str],
                 prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: that column of the row just before, per key.

    Rows are ordered by ``order`` (which must be unique within a key); the
    first row of a key gets nulls.
    """
    d = in_ranges(df, key, order)
    w = Window.partitionBy(*key, _RANGE).orderBy(*order)
    local = d.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry],
                     (F.row_number().over(w) == 1).alias("_first_in_range"))
    # Last row of every range, then the last row of the previous range that holds the key.
    last = d.groupBy(*key, _RANGE).agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    edge = last.select(*key, _RANGE, F.lag("_last").over(Window.partitionBy(*key).orderBy(_RANGE)).alias("_edge"))
    out = local.join(edge, [*key, _RANGE], "left")
    return out.select(*df.columns, *[
        F.when(F.col("_first_in_range"), F.col(f"_edge.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c)
        for c in carry])


def max_before(df: DataFrame, key: list[str], order_col: str, value_col: str, out_col: str,
               inclusive: bool = False) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows of the key with a smaller ``order_col``.

    Strictly smaller by default; with ``inclusive`` rows with an equal
    ``order_col`` count too.
    """
    d = in_ranges(df, key, [order_col]).withColumn("_ord", F.unix_micros(F.col(order_col)))
    w = Window.partitionBy(*key, _RANGE).orderBy("_ord").rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = d.withColumn("_local", F.max(value_col).over(w))
    per_range = d.groupBy(*key, _RANGE).agg(F.max(value_col).alias("_max"))
    earlier = Window.partitionBy(*key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_range.select(*key, _RANGE, F.max("_max").over(earlier).alias("_prior"))
    return (local.join(prior, [*key, _RANGE], "left")
            .select(*df.columns, F.greatest("_local", "_prior").alias(out_col)))


def asof_latest(probes: DataFrame, build: DataFrame, key: list[str], probe_ts: str, build_ts: str,
                tiebreak: str, values: list[str]) -> DataFrame:
    """For each probe row, the build row of the same key with the latest ``build_ts <= probe_ts``.

    Ties on ``build_ts`` go to the largest ``tiebreak``.  Adds ``values`` of
    that build row (null when none exists).  Probe and build rows are merged
    into one ordered stream; a probe's answer inside its range is the last
    build row so far, and otherwise the last build row of the latest earlier
    range.
    """
    pcols = probes.columns
    val_type = "struct<" + ",".join(f"{v}:{t}" for v, t in _types(build, values)) + ">"
    others = [c for c in pcols if c not in key]
    p = probes.select(*pcols, F.col(probe_ts).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("long").alias("_tb"), F.lit(None).cast(val_type).alias("_val"))
    q = build.select(*key, *[F.lit(None).cast(t).alias(c) for c, t in _types(probes, others)],
                     F.col(build_ts).alias("_t"), F.lit(0).alias("_kind"),
                     F.col(tiebreak).cast("long").alias("_tb"), F.struct(*values).alias("_val"))
    # Build rows sort before probes at the same instant, larger tiebreak last.
    u = in_ranges(p.unionByName(q.select(*pcols, "_t", "_kind", "_tb", "_val")), key, ["_t", "_kind", "_tb"])
    w = (Window.partitionBy(*key, _RANGE).orderBy("_t", "_kind", F.col("_tb").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, 0))
    local = u.withColumn("_here", F.last("_val", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    # The last build row of every range, then of all ranges before it.
    last = u.groupBy(*key, _RANGE).agg(
        F.max_by("_val", F.when(F.col("_kind") == 0, F.struct("_t", "_tb"))).alias("_last"))
    earlier = Window.partitionBy(*key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    prior = last.select(*key, _RANGE, F.last("_last", ignorenulls=True).over(earlier).alias("_prior"))
    chosen = F.coalesce(F.col("_here"), F.col("_prior"))
    return (local.join(prior, [*key, _RANGE], "left")
            .select(*pcols, *[chosen[v].alias(v) for v in values]))


def _types(df: DataFrame, cols: list[str]) -> list[tuple[str, str]]:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(c, fields[c]) for c in cols]
