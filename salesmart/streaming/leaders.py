"""Deduplication across micro-batches, with support for arbitrarily late data.

A version of a transaction may arrive at any time and supersede the current one, so no watermark can expire an ID.
Every version ever selected is therefore persisted with its batch ID in a state table rather than in executor memory.
The previous versions of an ID also identify the date partitions that may contain a superseded record.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import month_label
from salesmart.incremental.changes import SaleChanges
from salesmart.operators.dedup import SortOrder, deduplicate_stored
from salesmart.operators.joins import semi_join
from salesmart.operators.sieve import candidates
from salesmart.plans.silver import conform_transactions
from salesmart.sources.files import Location
from salesmart.sources.runs import SortedRuns
from salesmart.sources.schemas import Source
from salesmart.sources.scratch import materialize, create_work_folder
from salesmart.sources.tables import PartitionedTable

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class DedupChanges:
    """The result of deduplicating a batch: the selected raw `rows` and the `displaced` versions they supersede."""

    source: Source
    rows: DataFrame
    displaced: DataFrame
    batch_id: int

    @classmethod
    def elect(
        cls,
        batch_df: DataFrame,
        source: Source,
        sort_order: SortOrder,
        state: Location,
        batch_id: int,
    ) -> DedupChanges:
        """Select and persist the rows that outrank all versions so far by `sort_order`. Idempotent on batch replay."""
        # Read intermediate tables in the caller's session, since the streaming session does not keep all its settings.
        history_table = SortedRuns(state, [source.key, _BATCH_COLUMN])
        folder = create_work_folder(state.spark, "batch")
        history_table.recover()
        batch_df = batch_df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("long"))
        history_df = (
            history_table.find(batch_df.select(source.key))
            if history_table.exists()
            else batch_df.limit(0)
        )
        previous_df = materialize(
            history_df.filter(F.col(_BATCH_COLUMN) < batch_id), folder
        )

        deduplicated_df = deduplicate_stored(
            previous_df.unionByName(batch_df),
            [source.key],
            [*sort_order, _BATCH_COLUMN],
        )
        selected_df = materialize(
            deduplicated_df.filter(F.col(_BATCH_COLUMN) == batch_id).select(
                *batch_df.columns
            ),
            folder,
        )
        history_table.merge(selected_df)

        candidate_ids_df = candidates(
            selected_df.select(source.key), previous_df.select(source.key)
        )
        return cls(
            source,
            selected_df.drop(_BATCH_COLUMN),
            semi_join(previous_df, candidate_ids_df).drop(_BATCH_COLUMN),
            batch_id,
        )

    def changes(self) -> SaleChanges:
        """Return this batch's change set for a sales table. Applying it is idempotent."""
        return SaleChanges(
            self.rows.select(self.source.key),
            conform_transactions(self.rows, self.source),
        )

    def moved(self) -> DataFrame:
        """Return all sales that this batch may insert or delete."""
        return conform_transactions(self.rows.unionByName(self.displaced), self.source)

    @cached_property
    def days(self) -> DataFrame:
        """The distinct transaction dates that this batch may affect, with their months."""
        days_df = materialize(self.moved().select("transaction_date").distinct())
        return days_df.withColumn("year_month", month_label("transaction_date"))

    def apply_to(self, sales_table: PartitionedTable, *columns: str) -> None:
        """Merge the batch into this stream's sales, partitioned by day or month. Only affected partitions are read.

        If `columns` are given, the table stores only those columns plus the transaction ID and date.
        """
        changes = self.changes()
        sales_df = (
            changes.sales.select(self.source.key, "transaction_date", *columns)
            if columns
            else changes.sales
        )
        sales_table.amend(sales_df, changes.ids, sales_table.partitions_of(self.days))
