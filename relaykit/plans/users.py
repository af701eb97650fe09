"""User-changelog jobs and the personalisation joins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators import decode as dec
from relaykit.operators import greetings, users
from relaykit.operators.messages import decoded_messages
from relaykit.operators.quality import quarantined, undecodable_users
from relaykit.plans import outputs
from relaykit.plans.messages import new_messages
from relaykit.plans.runs import Run
from relaykit.session import use_utc
from relaykit.sources.logs import distinct_records, read_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return users.applied_changes(read_table(spark, data_dir, "user_changelog"))


def decode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    log = read_table(spark, data_dir, "user_changelog")
    cols = ["log_partition", "log_offset", "user_key", "ok", "is_delete", "first_name", "last_name"]
    return distinct_records(dec.decode_users(log).select(*cols))


def latest_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table. Changes that do not decode go to quarantine."""
    rejected = undecodable_users(read_table(spark, data_dir, "user_changelog"))
    outputs.replace(spark, "latest_user_table", rejected, "quarantine")
    return users.latest_user_table(_changes(spark, data_dir))


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted changelog, replacing the previous compaction."""
    use_utc(spark)
    compacted = users.compact_changelog(read_table(spark, data_dir, "user_changelog"))
    return outputs.replace(spark, "compact_changelog", compacted)


def user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version history table, replacing the previous run."""
    return outputs.replace(spark, "user_versions", users.user_versions(_changes(spark, data_dir)))


def lookalike_user_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.lookalike_keys(read_table(spark, data_dir, "user_changelog"))


def _greetings(
    run: Run, data_dir: str, until: dt.datetime | None, greet: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Appends the greetings of the messages that no earlier run has read. Messages and
    user changes that do not decode go to quarantine."""
    messages, rejected = new_messages(run, data_dir, until, "record_key")
    new = distinct_records(dec.decode_users(run.unread(data_dir, "user_changelog", until)).where(~F.col("ok")))
    if run.has_work:
        changelog = read_table(run.spark, data_dir, "user_changelog")
        if until is not None:
            changelog = changelog.where(F.col("record_ts") < F.lit(until))
        run.write("greetings", greet(messages, users.applied_changes(changelog)))
        run.write("quarantine", rejected.unionByName(quarantined(new, "user_changelog", "decode")))
        run.commit()
    return run.log("greetings")


def greetings_current(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Messages personalised with the receiver's name in the user table as it is when the
    job runs; Spark copies the table to every task when it measures small. Called again
    with the same ``root`` the job goes on with the messages that have arrived since."""
    greet = lambda messages, changes: greetings.greet_current(messages, users.latest_user_table(changes))
    return _greetings(Run(spark, "greetings_current", root), data_dir, until, greet)


def greetings_as_of(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Messages personalised with the name in force when they arrived. Called again with
    the same ``root`` the job goes on with the messages that have arrived since."""
    return _greetings(Run(spark, "greetings_as_of", root), data_dir, until, greetings.greet_as_of)


def greeting_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = _changes(spark, data_dir)
    messages = decoded_messages(read_table(spark, data_dir, "message_log"))
    return greetings.greeting_misses(messages, changes)


def export_users_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table as keyed wire records, written to the job's output."""
    lines = dec.export_users_delimited(users.latest_user_table(_changes(spark, data_dir)))
    return outputs.replace(spark, "export_users_delimited", lines)


def erase_deleted_users(
    spark: SparkSession, data_dir: str, root: str | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """The message archive without anything sent by or to users who have been deleted.

    First the messages that have arrived since the last run are added to the archive. Then
    the files that hold messages of deleted users are written anew without them; all others
    stay as they are. ``files`` names the archive's files. ``replaced`` names those that are
    no longer part of it and still hold erased messages: delete them from the storage."""
    run = Run(spark, "erase_deleted_users", root)
    messages, rejected = new_messages(run, data_dir, until)
    path = F.col("_metadata.file_path").alias("path")
    if run.has_work:
        before = run.state("files")
        run.write("archive", messages)
        run.write("quarantine", rejected)
        added = run.written("archive").select(path).distinct()
        run.write("files", added if before is None else before.unionByName(added))
        run.commit()

    changelog = read_table(spark, data_dir, "user_changelog")
    if until is not None:
        changelog = changelog.where(F.col("record_ts") < F.lit(until))
    erased = users.latest_values(users.applied_changes(changelog)).where("is_delete").select("user_key").checkpoint()
    purge, files = Run(spark, "erase_deleted_users", run.root), run.state("files")
    archive = run.log("archive").select("*", path).join(files, "path", "left_semi")
    named = archive.select("path", F.explode(F.array("sender", "receiver")).alias("user_key"))
    touched = named.join(erased, "user_key", "left_semi").select("path").distinct().checkpoint()
    if not touched.isEmpty():
        kept = archive.join(touched, "path", "left_semi").drop("path")
        for side in ("sender", "receiver"):
            kept = kept.join(erased.withColumnRenamed("user_key", side), side, "left_anti")
        purge.write("archive", kept.select(*messages.columns))
        rewritten = purge.written("archive").select(path).distinct()
        purge.write("files", files.join(touched, "path", "left_anti").unionByName(rewritten))
        purge.write("replaced", touched)
        purge.commit()
    return purge.log("archive").select("*", path).join(purge.state("files"), "path", "left_semi").drop("path")
