"""Identify inactive users and the documents to archive.

A user's activity is evaluated only on their established documents: those whose registration date is
at least ``registered_days`` old. The user is inactive if the latest event among these is at least
``idle_days`` old. All of their documents are then archived, including recent ones. Documents with a
null ``user_id`` are treated as a single user.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.functions.numbers import sum_if
from eventkeep.functions.text import is_distinct_from
from eventkeep.functions.times import epoch_seconds, timestamp_literal
from eventkeep.operators.joins import lookup, with_membership_flag
from eventkeep.operators.ordering import row_number, scan_in_order

COMPARED_FIELDS = (
    "user_id",
    "event_type",
    "event_time",
    "user_info.email",
    "user_info.registration_date",
    "detail",
)

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class ArchivalRule:
    """Thresholds for an archival run at ``run_time``. Both cutoffs are inclusive."""

    run_time: datetime
    registered_days: int = 30
    idle_days: int = 14

    @property
    def registered_cutoff(self) -> Column:
        return timestamp_literal(self.run_time - timedelta(days=self.registered_days))

    @property
    def idle_cutoff(self) -> Column:
        return timestamp_literal(self.run_time - timedelta(days=self.idle_days))

    def is_established(self) -> Column:
        """Check whether a document's registration date is at or before the registration cutoff."""
        return F.col("user_info.registration_date") <= self.registered_cutoff

    def last_event(self) -> Column:
        """Return an aggregate for the latest event time among a user's established documents."""
        return F.max(F.when(self.is_established(), F.col("event_time")))

    def is_idle(self, column: str) -> Column:
        """Check whether a timestamp is at or before the idle cutoff. Null input yields null."""
        return F.col(column) <= self.idle_cutoff


def filter_established_documents(docs: DataFrame, rule: ArchivalRule) -> DataFrame:
    """Return the established documents, which are used to evaluate user activity."""
    return docs.where(rule.is_established())


def get_last_event_times(docs: DataFrame) -> DataFrame:
    """Return each user's ``last_event``, which is null if all of their event times are null."""
    return docs.groupBy("user_id").agg(F.max("event_time").alias("last_event"))


def find_inactive_users(docs: DataFrame, rule: ArchivalRule) -> DataFrame:
    """Return the ``user_id`` and ``last_event`` of each user who is inactive under ``rule``."""
    return get_last_event_times(filter_established_documents(docs, rule)).where(
        rule.is_idle("last_event")
    )


def filter_documents_by_users(docs: DataFrame, users: DataFrame) -> DataFrame:
    """Return all documents that belong to the given users."""
    return lookup(docs, users.select("user_id"), ["user_id"], "left_semi")


def exclude_documents_by_users(docs: DataFrame, users: DataFrame) -> DataFrame:
    """Return all documents that do not belong to the given users."""
    return lookup(docs, users.select("user_id"), ["user_id"], "left_anti")


def find_archival_candidates(docs: DataFrame, rule: ArchivalRule) -> DataFrame:
    """Return inactive users with their established document ids and count of documents to archive.

    Ids are collected only after filtering out active users, who include the highest-volume ones.
    For lists that may be too large for one row, use ``paginate_document_ids``.
    """
    return (
        filter_documents_by_users(docs, find_inactive_users(docs, rule))
        .groupBy("user_id")
        .agg(
            rule.last_event().alias("last_event"),
            F.sort_array(
                F.collect_list(F.when(rule.is_established(), F.col("_id")))
            ).alias("doc_ids"),
            F.count("*").alias("docs_to_move"),
            F.count_if(~rule.is_idle("event_time")).alias("recent_docs"),
        )
    )


def paginate_document_ids(docs: DataFrame, page_size: int = 1000) -> DataFrame:
    """Split each user's document ids, in ascending order, into pages numbered from 1."""
    ids = docs.select("user_id", "_id")
    numbered = scan_in_order(ids, keys=["user_id"], order=["_id"], place=row_number())
    return numbered.groupBy(
        "user_id", F.ceil(F.col("place") / page_size).alias("page")
    ).agg(F.sort_array(F.collect_list("_id")).alias("doc_ids"))


def compare_rules(docs: DataFrame, rules: Sequence[ArchivalRule]) -> DataFrame:
    """Summarise what each of ``rules`` would archive, in a single pass over the documents."""
    user_stats = docs.groupBy("user_id").agg(
        F.count("*").alias("documents"),
        F.max("event_time").alias("last_seen"),
        *(
            rule.last_event().alias(f"last_event_{index}")
            for index, rule in enumerate(rules)
        ),
    )

    def summarise_rule(index: int, rule: ArchivalRule) -> Column:
        is_inactive = rule.is_idle(f"last_event_{index}")
        return F.struct(
            F.lit(rule.registered_days).alias("registered_days"),
            F.lit(rule.idle_days).alias("idle_days"),
            F.count_if(is_inactive).alias("inactive_users"),
            sum_if(is_inactive, "documents").alias("docs_to_move"),
            F.count_if(is_inactive & ~rule.is_idle("last_seen")).alias(
                "recently_active_users"
            ),
        )

    summaries = F.array(
        *(summarise_rule(index, rule) for index, rule in enumerate(rules))
    )
    return user_stats.agg(summaries.alias("outcomes")).select(F.inline("outcomes"))


def compute_archival_dates(
    docs: DataFrame, first_rule: ArchivalRule, num_runs: int
) -> DataFrame:
    """Compute the ``run_date`` on which each user is archived over ``num_runs`` daily runs.

    Users who are never archived are omitted. This takes a single pass instead of one per day: each
    document has a first run at which it is established and a first run at which it is idle, and a
    user is archived on the first run at which all of their established documents are idle.
    """

    def get_first_run(column: str, cutoff: Column) -> Column:
        days_ahead = (
            epoch_seconds(F.col(column)) - epoch_seconds(cutoff)
        ) / _SECONDS_PER_DAY
        return F.greatest(F.ceil(days_ahead).cast("int"), F.lit(0))

    first_established_run = get_first_run(
        "user_info.registration_date", first_rule.registered_cutoff
    )
    # Pre-aggregate so the window processes at most ``num_runs`` rows per user.
    stages = (
        docs.where(
            F.isnotnull("user_info.registration_date") & F.isnotnull("event_time")
        )
        .groupBy("user_id", first_established_run.alias("counts_from"))
        .agg(F.max("event_time").alias("last_event"))
        .where(F.col("counts_from") < num_runs)
    )
    user_window = Window.partitionBy("user_id").orderBy("counts_from")
    first_idle_run = F.max(get_first_run("last_event", first_rule.idle_cutoff)).over(
        user_window
    )
    return (
        stages.select(
            "user_id",
            F.greatest("counts_from", first_idle_run).alias("run"),
            F.lead("counts_from", default=num_runs)
            .over(user_window)
            .alias("next_stage"),
        )
        .where(F.col("run") < F.col("next_stage"))
        .groupBy("user_id")
        .agg(
            F.date_add(F.lit(first_rule.run_time.date()), F.min("run")).alias(
                "run_date"
            )
        )
    )


def find_documents_to_restore(
    live: DataFrame, archive: DataFrame, rule: ArchivalRule
) -> DataFrame:
    """Return the archived documents of reactivated users, with an ``already_live`` flag."""
    recent_docs = live.where(~rule.is_idle("event_time") & F.col("user_id").isNotNull())
    docs_to_restore = filter_documents_by_users(
        archive, recent_docs.select("user_id").distinct()
    )
    return with_membership_flag(docs_to_restore, live.select("_id"), "already_live")


def find_overlapping_documents(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Return documents present in both collections, with the fields in which the copies differ."""
    differing_fields = F.array_compact(
        F.array(
            *(
                F.when(
                    is_distinct_from(F.col(f"live.{field}"), F.col(f"archive.{field}")),
                    field,
                )
                for field in COMPARED_FIELDS
            )
        )
    )
    return (
        live.alias("live")
        .join(archive.alias("archive"), "_id")
        .select("_id", "live.user_id", differing_fields.alias("differing_fields"))
        .withColumn("identical", F.size("differing_fields") == 0)
    )
