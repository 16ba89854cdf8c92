"""Standard feed load: define the external table, overwrite the raw table, then append to it.

The replace and append steps both copy all landed data, so a full load writes each row to the raw
table twice. Run only the first two steps to load each row once.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target

from landfall.feeds import FEEDS, Feed
from landfall.sources.files import generate_unique_name
from landfall.sources.landing import define_external, read_external
from landfall.sources.tables import Database, IdempotencyKey

DEFINE, REPLACE, APPEND = STEPS = ("define", "replace", "append")
MAX_ATTEMPTS = 2
MONTH_PARTITION_EXPR = "concat_ws('-', year, month)"

log = logging.getLogger(__name__)


class LoadError(Exception):
    """Raised when a step fails on every attempt. The message names a malformed record's file."""

    def __init__(self, feed: Feed, step: str, reason: str) -> None:
        super().__init__(f"{feed.name}: {step} failed {MAX_ATTEMPTS} times: {reason}")
        self.step = step


def replace_raw(
    database: Database, feed: Feed, receipt: IdempotencyKey | None = None
) -> None:
    """Overwrite the raw table's data and schema with all files landed so far.

    The source files are already partitioned by month, so partitioning the table needs no shuffle.
    """
    partition_expr = MONTH_PARTITION_EXPR if feed.by_month else None
    database.table(feed.raw_name).replace(
        read_external(database, feed), receipt, partition_expr
    )


def append_raw(
    database: Database, feed: Feed, receipt: IdempotencyKey | None = None
) -> None:
    """Append all files landed so far to the existing raw table."""
    database.table(feed.raw_name).append(read_external(database, feed), receipt)


def load(
    database: Database,
    landing_root: str,
    feed: Feed,
    steps: Collection[str] = STEPS,
    run_id: str | None = None,
) -> list[str]:
    """Run the requested steps in order and return the steps that were executed.

    Each step is atomic. A failed step is retried once; if it fails again, `LoadError` is raised
    and the remaining steps are skipped. The raw table tracks the completed steps of `run_id`, so
    restarting an interrupted run resumes where it left off.
    The replace and append steps do not shuffle: each is one map-only job over the CSV splits.
    """
    if unknown_steps := set(steps) - set(STEPS):
        raise ValueError(f"unknown steps {sorted(unknown_steps)}; choose from {STEPS}")
    run_id = run_id or generate_unique_name()
    pending = set(steps) - get_completed_steps(database, feed, run_id)
    if pending != set(steps):
        database.table(feed.raw_name).register()
    # Without a metastore, the external table definition does not persist across sessions.
    if pending and not database.spark.catalog.tableExists(
        f"{database.name}.{feed.external_name}"
    ):
        pending.add(DEFINE)

    actions = {
        DEFINE: partial(define_external, database, landing_root, feed),
        REPLACE: partial(
            replace_raw, database, feed, _step_idempotency_key(run_id, REPLACE)
        ),
        APPEND: partial(
            append_raw, database, feed, _step_idempotency_key(run_id, APPEND)
        ),
    }
    steps_to_run = [step for step in STEPS if step in pending]
    for step in steps_to_run:
        _run_step(feed, step, actions[step])
        log.info("%s: %s finished in run %s", feed.name, step, run_id)
    return steps_to_run


def load_all(
    database: Database,
    landing_root: str,
    feeds: Sequence[Feed] = FEEDS,
    steps: Collection[str] = STEPS,
    run_id: str | None = None,
) -> dict[str, LoadError]:
    """Load feeds concurrently and return any failures, keyed by feed name.

    Loads are independent, so one failure neither stops nor rolls back the others. Small feeds can
    use the cores left idle while the last tasks of a large feed finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            feed.name: pool.submit(
                inheritable_thread_target(database.spark)(load),
                database,
                landing_root,
                feed,
                steps,
                run_id,
            )
            for feed in feeds
        }
    failures = {}
    for feed_name, future in futures.items():
        try:
            future.result()
        except LoadError as error:
            log.error("%s", error)
            failures[feed_name] = error
    return failures


def get_completed_steps(database: Database, feed: Feed, run_id: str) -> set[str]:
    """Return the steps of a run that can be skipped, based only on persisted state."""
    raw_table = database.table(feed.raw_name)
    replace_writers = [
        writer
        for writer in raw_table.writers
        if re.fullmatch(f"load .* {REPLACE}", writer)
    ]
    if _step_idempotency_key(run_id, REPLACE).writer in replace_writers[:-1]:
        # Superseded by a later run, whose overwrite would also have dropped this run's append.
        return set(STEPS)
    committed = {
        step
        for step in (REPLACE, APPEND)
        if raw_table.has(_step_idempotency_key(run_id, step))
    }
    return committed | {DEFINE} if committed else set()


def summarize_error(error: Exception) -> str:
    """Return the error message on one line, without the stack trace or query plan."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    summary = re.split(r"\n\s*(?:at |JVM stacktrace:|=== Streaming Query)", message)[0]
    return " ".join(summary.split())


def _step_idempotency_key(run_id: str, step: str) -> IdempotencyKey:
    return IdempotencyKey(f"load {run_id} {step}")


def _run_step(feed: Feed, step: str, action: Callable[[], None]) -> None:
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            return action()
        except Exception as error:
            reason = summarize_error(error)
            if attempt == MAX_ATTEMPTS:
                raise LoadError(feed, step, reason) from error
            log.warning("%s: %s failed and is tried again: %s", feed.name, step, reason)
