"""What became of every delivered order row in a warehouse load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.plans import load
from craftmart.session import materialize
from craftmart.sources.warehouse import Warehouse

OUTCOMES = ("repeated", "older_version", "quarantined", "collapsed", "inserted", "updated", "unchanged")


class RowsUnaccounted(ValueError):
    """The outcomes do not add up to the rows read, or to the rows the load added."""


def load_and_account(wh: Warehouse, orders: DataFrame, customers: DataFrame,
                     batch_ts: dt.datetime) -> DataFrame:
    """Load one batch and return the number of order rows per outcome.

    ``repeated``: copies of a row beyond the first. ``older_version``: a later row of the
    same order was delivered. ``quarantined``: the order can't be loaded. ``collapsed``:
    another order with the same fact key was preferred. ``inserted``, ``updated`` and
    ``unchanged``: what the order did to the fact, found by comparing it with
    the fact as it was before. Raises ``RowsUnaccounted`` if rows are missing.
    """
    before = wh.read("f_order")
    loaded, resolved = load.load_batch(wh, orders, customers, batch_ts)
    counts = {r.table_name: r for r in loaded.collect()}

    # Rows are told apart by a 128-bit hash, so that whole rows need not be moved.
    row = [*orders.columns, *[F.col(c).isNull() for c in orders.columns]]
    read = orders.groupBy("order_id", F.xxhash64(*row).alias("_a"), F.xxhash64(F.lit(1), *row).alias("_b")) \
        .agg(F.count(F.lit(1)).alias("_copies")) \
        .agg(F.coalesce(F.sum("_copies"), F.lit(0)), F.count(F.lit(1)), F.count_distinct("order_id")).first()
    n_rows, n_distinct, n_orders = read
    resolved = materialize(resolved, "resolved-facts")
    n_usable = resolved.agg(F.count_distinct("source_order_id")).first()[0]

    spec = schemas.ORDER_SPEC
    keys, values = list(spec.natural_key), spec.update_cols
    kept = load.fact_source(resolved)
    stored = before.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_stored"))
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    outcome = (F.when(F.max("_stored").isNull(), "inserted")
               .when(F.bool_or(changed), "updated").otherwise("unchanged"))
    found = dict(kept.join(stored, keys, "left").groupBy("source_order_id").agg(outcome.alias("outcome"))
                 .groupBy("outcome").count().collect())
    found |= {"repeated": n_rows - n_distinct, "older_version": n_distinct - n_orders,
              "quarantined": quarantined_orders(wh, batch_ts), "collapsed": n_usable - sum(found.values())}
    if sum(found.values()) != n_rows:
        raise RowsUnaccounted(f"{n_rows} rows read, but the outcomes add up to {sum(found.values())}: {found}")
    if found.get("inserted", 0) != counts["f_order"].inserted:
        raise RowsUnaccounted(f"{counts['f_order'].inserted} facts added, but {found.get('inserted', 0)} orders inserted")
    return wh.spark.createDataFrame([(o, found.get(o, 0)) for o in OUTCOMES], "outcome string, row_count long")


def quarantined_orders(wh: Warehouse, batch_ts: dt.datetime) -> int:
    """Orders that the load stamped ``batch_ts`` set aside, whatever the number of reasons."""
    return wh.read("quarantine").filter(F.col("load_dttm") == F.lit(batch_ts).cast("timestamp_ntz")) \
        .agg(F.count_distinct("order_id")).first()[0]
