"""Customer documents, addresses included, as a search index holds them, and what changed between two syncs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changestream.spec import ADDRESSES, CUSTOMERS, OP_DELETE, ORDER_COLUMNS, TableSpec

SYNCS = ("last", "this")


def _rows_at(log: DataFrame, spec: TableSpec, columns: list[str], times: tuple[Column, Column]) -> DataFrame:
    """Per key, the live row (a struct, or NULL) known before each of two capture times, in one aggregate."""
    row, position = F.struct("op", *columns), F.struct(*ORDER_COLUMNS)
    known = [F.max_by(row, F.when(F.col("captured_ms") < t, position)).alias(s) for s, t in zip(SYNCS, times, strict=True)]
    live = lambda s: F.when(F.col(s)["op"] != OP_DELETE, F.struct(*[F.col(s)[c].alias(c) for c in columns])).alias(s)
    return log.groupBy(*spec.key_names).agg(*known).select(*spec.key_names, *map(live, SYNCS))


def changed_documents(customers: DataFrame, addresses: DataFrame, last_sync: Column, this_sync: Column) -> DataFrame:
    """One row per customer whose document differs between the syncs: ``upsert`` with the new one, or ``delete``.

    The logs need ``captured_ms``; a sync knows the changes captured before its time, in milliseconds. Customers without
    an id have no document.
    """
    times = (last_sync, this_sync)
    people = _rows_at(customers.where("id is not null"), CUSTOMERS, CUSTOMERS.column_names, times)
    places = _rows_at(addresses, ADDRESSES, ["address_no", *ADDRESSES.column_names], times)
    listed = [F.sort_array(F.collect_list(s)).alias(f"{s}_addresses") for s in SYNCS]
    places = places.groupBy(F.col("customer_id").alias("id")).agg(*listed)
    both = people.join(places, "id", "left")

    def document(s: str) -> Column:
        none = F.array().cast(places.schema[f"{s}_addresses"].dataType)
        fields = [F.col(s)[c].alias(c) for c in CUSTOMERS.column_names]
        return F.when(F.col(s).isNotNull(), F.struct(*fields, F.coalesce(f"{s}_addresses", none).alias("addresses")))

    documents = both.select("id", *[document(s).alias(s) for s in SYNCS]).where("not (last <=> this)")
    action = F.when(F.col("this").isNull(), "delete").otherwise("upsert").alias("action")
    return documents.select("id", action, *[F.col("this")[c].alias(c) for c in (*CUSTOMERS.column_names, "addresses")])
