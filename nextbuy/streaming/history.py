"""Per-customer change history in event-time order, regardless of arrival order."""

from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, struct, when
from pyspark.sql.types import StructType

from nextbuy.columns import CUSTOMER_ID_COL
from nextbuy.operators.changes import CHANGE_ID, CHANGE_ORDER, CHANGED_AT
from nextbuy.operators.ordering import with_previous_row
from nextbuy.operators.skew import detect_hot_keys, salted_lookup_join
from nextbuy.sources.files import Location
from nextbuy.sources.partitions import PartitionedTable
from nextbuy.sources.scratch import materialize
from nextbuy.sources.small import collect_small
from nextbuy.streaming.sinks import ID_BUCKET, DatePartitionedLog, id_bucket


class ChangeHistory:
    """Finds the changes adjacent to new ones without scanning earlier date partitions.

    Stores each customer's latest change and a log of *links*, which pair a change with its
    predecessor and are partitioned by the later change's date. The last change before any date is
    therefore either the latest change or part of a link on or after that date. A late change widens
    the scan only for its own id bucket.

    ``change_schema`` must start with the ``CHANGE_ORDER`` fields.
    """

    def __init__(self, location: Location, change_schema: StructType, buckets: int):
        latest_schema = StructType.fromDDL(
            f"{CUSTOMER_ID_COL} string, {ID_BUCKET} int"
        ).add("change", change_schema)
        links_schema = StructType([*latest_schema]).add("previous", change_schema)
        self._latest = PartitionedTable(location / "latest", latest_schema, ID_BUCKET)
        self._links = DatePartitionedLog(
            location / "links", links_schema, f"change.{CHANGED_AT}"
        )
        self._buckets = buckets

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Add a micro-batch of ``change`` rows to the history and return the resulting links.

        Returns each (``change``, ``previous``) pair where at least one side is new. ``is_new``
        indicates whether ``change`` is new.
        """
        self._latest.recover()
        affected_changes = materialize(self._with_neighbours(materialize(batch_df)))
        links = materialize(
            with_previous_row(
                affected_changes, [CUSTOMER_ID_COL], CHANGE_ORDER, ["change", "is_new"]
            )
            .filter(col("is_new") | col("previous.is_new"))
            .withColumn("previous", col("previous.change"))
        )
        # Write links first, so a retried batch can recover the latest changes that it overwrote.
        self._links.append(links, batch_id, ID_BUCKET)
        latest_changes = affected_changes.groupBy(CUSTOMER_ID_COL, ID_BUCKET).agg(
            F.max("change").alias("change")
        )
        self._latest.upsert(latest_changes, [CUSTOMER_ID_COL])
        return links.select(CUSTOMER_ID_COL, "change", "previous", "is_new")

    def _with_neighbours(self, new_changes: DataFrame) -> DataFrame:
        """Return each affected customer's changes from their first new change's predecessor on."""
        order_fields = [col("change")[name].alias(name) for name in CHANGE_ORDER]
        sort_key = struct(*order_fields)
        start_keys = materialize(
            new_changes.groupBy(CUSTOMER_ID_COL).agg(F.min(sort_key).alias("start"))
        )
        existing_changes = self._known_changes(start_keys).withColumn(
            "is_new", lit(False)
        )
        changes = existing_changes.unionByName(
            new_changes.withColumn("is_new", lit(True))
        )
        # Changes before the start share a null group key, so only the latest of them is kept.
        group_key = when(sort_key >= col("start"), col("change")[CHANGE_ID])
        return (
            salted_lookup_join(
                changes,
                start_keys,
                [CUSTOMER_ID_COL],
                hot=detect_hot_keys(new_changes, [CUSTOMER_ID_COL]),
            )
            .groupBy(CUSTOMER_ID_COL, group_key)
            .agg(F.max("change").alias("change"), F.max("is_new").alias("is_new"))
            .select(
                CUSTOMER_ID_COL,
                "change",
                "is_new",
                id_bucket(self._buckets),
                *order_fields,
            )
        )

    def _known_changes(self, start_keys: DataFrame) -> DataFrame:
        first_day = F.min(col("start")[CHANGED_AT].cast("date")).alias("first_day")
        bucket_rows = collect_small(
            start_keys.groupBy(id_bucket(self._buckets)).agg(first_day)
        )
        first_day_by_bucket = {row[ID_BUCKET]: row["first_day"] for row in bucket_rows}

        def get_buckets_to_scan(day) -> list[int]:
            return [
                bucket
                for bucket, start_day in first_day_by_bucket.items()
                if start_day <= day
            ]

        exploded_changes = explode(array_compact(array("change", "previous")))
        linked_change_dfs = (
            self._links.read(days)
            .filter(col(ID_BUCKET).isin(buckets))
            .select(CUSTOMER_ID_COL, exploded_changes)
            for buckets, days in groupby(self._links.days(), get_buckets_to_scan)
            if buckets
        )
        latest_changes = self._latest.read(map(str, first_day_by_bucket)).select(
            CUSTOMER_ID_COL, "change"
        )
        return reduce(lambda acc, df: acc.union(df), linked_change_dfs, latest_changes)
