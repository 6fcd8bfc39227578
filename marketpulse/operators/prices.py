"""Price-history operators: parse downloaded daily series and collapse overlapping downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.text import NUMBER, strict_json
from marketpulse.schemas import PRICE_HISTORY

#: The only dataset metric that holds prices; compared exactly.
PRICE_METRIC = "Price"

REASON_SHORT = "fewer than two cells"
REASON_BAD_DATE = "unparseable date"
REASON_BAD_PRICE = "unparseable price"


def _cell_text(cell: Column) -> Column:
    """A JSON scalar as text: a string's content, other values as JSON text."""
    kind = F.schema_of_variant(cell)
    return F.when(kind == "STRING", F.variant_get(cell, "$", "string")).otherwise(F.to_json(cell))


def _cell_number(cell: Column) -> Column:
    """A JSON string or number as a double; anything else is null."""
    kind = F.schema_of_variant(cell)
    numeric = kind.rlike(r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)")
    text = F.variant_get(cell, "$", "string")
    # A cast alone would take "12.5d" for a number.
    return (F.when(kind == "STRING", F.when(text.rlike(NUMBER), text.try_cast("double")))
            .when(numeric, F.try_variant_get(cell, "$", "double")))


def _is_price_dataset(d: Column) -> Column:
    metric = F.try_variant_get(d, "$.metric", "variant")
    return F.coalesce((F.schema_of_variant(metric) == "STRING")
                      & (F.variant_get(metric, "$", "string") == PRICE_METRIC), F.lit(False))


def history_cells(payloads: DataFrame) -> DataFrame:
    """Every element of every usable reply's first ``Price`` dataset, parsed.

    Usable replies have status 200 and a JSON object body holding a list
    ``datasets``.  Returns request_id, stock_name, fetched_at, ``pos`` (index
    in the values list), date, price and ``reason`` (null when the element
    gives a price row).
    """
    v = strict_json(F.col("body"))
    datasets = F.try_variant_get(v, "$.datasets", "array<variant>")
    first_price = F.get(F.filter(datasets, _is_price_dataset), 0)
    values = F.try_variant_get(first_price, "$.values", "array<variant>")
    rows = (payloads.where(F.col("status_code") == 200)
            .select("request_id", "stock_name", "fetched_at", values.alias("_values"))
            .select("request_id", "stock_name", "fetched_at",
                    F.posexplode("_values").alias("pos", "_el")))
    cells = F.try_variant_get(F.col("_el"), "$", "array<variant>")
    date = F.try_to_date(_cell_text(F.get(cells, 0)), "yyyy-MM-dd")
    price = _cell_number(F.get(cells, 1))
    short = F.coalesce(F.size(cells) < 2, F.lit(True))
    reason = (F.when(short, F.lit(REASON_SHORT))
              .when(date.isNull(), F.lit(REASON_BAD_DATE))
              .when(price.isNull(), F.lit(REASON_BAD_PRICE)))
    return rows.select("request_id", "stock_name", "fetched_at", F.col("pos").cast("int").alias("pos"),
                       F.when(~short, date).alias("date"), F.when(~short, price).alias("price"),
                       reason.alias("reason"))


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add text ``year`` (four digits) and ``month`` (two digits) of ``date``."""
    return (df.withColumn("year", F.date_format("date", "yyyy"))
            .withColumn("month", F.date_format("date", "MM")))


def price_rows(cells: DataFrame) -> DataFrame:
    """Typed price rows (date, price, stock_name, year, month) plus their payload columns."""
    return with_date_parts(cells.where(F.col("reason").isNull()))


def typed_prices(rows: DataFrame) -> DataFrame:
    """The stored price-history schema, whatever the input held."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PRICE_HISTORY.fields])


def quarantine(cells: DataFrame) -> DataFrame:
    """Elements that gave no row, with the request and reason."""
    return cells.where(F.col("reason").isNotNull()).select("request_id", "stock_name", "pos", "reason")


def latest_per_day(rows: DataFrame) -> DataFrame:
    """One price per (stock_name, date): newest download wins, last listed element within it.

    ``n_payloads`` counts distinct downloads that list the day.  Runs as an
    aggregation on (stock_name, date); a hot stock's repeated downloads are
    combined map-side before the shuffle.
    """
    order = F.struct("fetched_at", "request_id", "pos")
    return (rows.groupBy("stock_name", "date")
            .agg(F.max_by(F.struct("price", "request_id"), order).alias("_w"),
                 F.countDistinct("request_id").alias("n_payloads"))
            .select("stock_name", "date", F.col("_w.price").alias("price"),
                    F.col("_w.request_id").alias("request_id"), "n_payloads")
            .transform(with_date_parts))


def price_versions(rows: DataFrame) -> DataFrame:
    """Every price that a stock's day had, each with the time in which it was the current one.

    Downloads count in the order in which they were fetched, whatever order they landed in.  A download that
    repeats the price before it extends that version; one that returns to an older price starts a new version.
    """
    day = Window.partitionBy("stock_name", "date")
    # Of a download's repeated days the last counts, and of downloads fetched at one time the largest id.
    listed = (rows.groupBy("stock_name", "date", "fetched_at")
              .agg(F.max_by(F.struct("price", "request_id"), F.struct("request_id", "pos")).alias("_w"))
              .select("stock_name", "date", "fetched_at", "_w.price", "_w.request_id"))
    in_time = day.orderBy("fetched_at")
    changed = ~F.lag("price").over(in_time).eqNullSafe(F.col("price"))
    numbered = (listed.withColumn("_changed", changed.cast("int"))
                .withColumn("version", F.sum("_changed").over(in_time).cast("int")))
    first = F.struct("fetched_at", "price", "request_id")
    versions = (numbered.groupBy("stock_name", "date", "version")
                .agg(F.min_by(first, "fetched_at").alias("_f"), F.count(F.lit(1)).alias("n_downloads")))
    return versions.select(
        "stock_name", "date", "version", "_f.price", F.col("_f.fetched_at").alias("valid_from"),
        F.lead("_f.fetched_at").over(day.orderBy("version")).alias("valid_to"), "_f.request_id", "n_downloads")
