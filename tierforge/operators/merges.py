"""SCD merges and upserts for stored tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tierforge.operators import scd1, scd2
from tierforge.operators.dedup import keep_latest
from tierforge.operators.joins import null_safe_join, replace_by_key
from tierforge.sources.history_tables import HistoryTable
from tierforge.sources.keyed_tables import KeyedTable
from tierforge.sources.scratch import materialized
from tierforge.sources.tables import StagedWrite


def stage_scd1(
    table: HistoryTable, source_df: DataFrame, columns: Sequence[str]
) -> StagedWrite:
    """Stage an SCD Type 1 upsert of ``columns`` from ``source_df``, which has one row per key.

    An update applies to every version of its key, so closed versions are rewritten too.
    """
    if not table.exists():
        return table.stage_replace(source_df)
    target_df = table.read()
    with materialized(
        scd1.plan_upsert(target_df, source_df, table.keys, columns)
    ) as plan_df:
        upserted_df = scd1.apply_upsert(target_df, plan_df, table.keys, columns)
        return table.stage_replace(
            replace_by_key(target_df, plan_df.select(*table.keys), upserted_df)
        )


def stage_scd2(
    table: HistoryTable,
    daily: DataFrame,
    tracked: Sequence[str],
    days: tuple[date, date],
    now: datetime,
    redone: DataFrame | None = None,
) -> StagedWrite:
    """Stage an SCD Type 2 merge that publishes closed and new versions atomically.

    ``days`` holds the first date in ``daily`` and the last date the job will merge. Raises
    ``ValueError`` if a later date was already merged, because its changes would be permanently
    rolled back. For keys in ``redone``, previous merges of this date range are rolled back even if
    the key is missing from ``daily``.
    """
    if not table.exists():
        return table.stage_replace(
            scd2.initialize_history(daily, table.keys, tracked, now)
        )
    first_day, last_day = days
    target_df = base_df = table.open_rows(first_day)
    if last_merged_day := scd2.get_last_merged_day(target_df, since=first_day):
        if last_merged_day > last_day:
            raise ValueError(
                f"{table.name} already has {last_merged_day}, after {last_day}."
            )
        if redone is not None:
            base_df = scd2.roll_back_keys(
                target_df, redone.select(*table.keys), first_day
            )
    with materialized(scd2.plan_merge(base_df, daily, table.keys, tracked)) as plan_df:
        merged_df = scd2.apply_merge(base_df, plan_df, table.keys, tracked, now)
        return table.stage_merged(first_day, target_df, merged_df)


def upsert_latest(
    table: KeyedTable,
    source_df: DataFrame,
    dedup_keys: Sequence[str],
    order_by: Sequence[str],
) -> None:
    """Upsert ``source_df``, keeping the latest existing or incoming row according to ``order_by``.

    ``dedup_keys`` is the table key or a finer grain. The upsert is idempotent and does not depend
    on the order in which rows arrive.
    """
    latest_df = keep_latest(source_df, dedup_keys, order_by)
    if not table.exists():
        table.replace(latest_df)
        return
    with materialized(latest_df) as incoming_df:
        table.upsert(
            keep_latest(
                incoming_df.unionByName(table.rows_of(incoming_df)),
                dedup_keys,
                order_by,
            )
        )


def classify_upsert_actions(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of ``source_df``, each with a ``load_action`` of updated or inserted."""
    existing_keys_df = target_df.select(
        *keys, lit("updated").alias("load_action")
    ).distinct()
    actions_df = null_safe_join(source_df.select(*keys), existing_keys_df, keys, "left")
    return actions_df.fillna({"load_action": "inserted"})
