"""Shared file ingestion steps: detect new file versions, quarantine invalid records and archive the files.

Files are never moved out of the drop folder, so each job tracks the latest ingested version of every file name: a
metadata fingerprint (`stamp`) of its path, modification time and size, and a content digest. This state is committed
with the run's other outputs, so a file counts as ingested exactly when its records are posted. Each file is one of:

- unchanged: it has the same stamp and is skipped without being opened;
- resent: it has a new stamp but the same content. Only its previously rejected records are revalidated;
- a new version: it is loaded in full, even if it reverts to the content of an earlier version. Jobs with additive
  records, which must not be posted twice, use the diff against the previous version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, expr, isnull, lit

from millbook.feeds.folders import (
    compute_content_digests,
    list_folder,
    add_line_numbers,
    scan_folder,
    write_files,
)
from millbook.feeds.layouts import Layout
from millbook.feeds.parsing import (
    feed_records,
    filter_valid_records,
    parse_records,
    quarantined,
)
from millbook.feeds.revisions import ADDED, compare_versions
from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize, new_scratch_path
from millbook.sources.files import Location, file_version_in
from millbook.sources.keyed import KeyedTable
from millbook.sources.store import Run
from millbook.sources.tables import Tables

# `loaded_in` is the store version that loaded the file's current content.
INGESTED_FILES = KeyedTable(
    "taken_files",
    ("reader", "file_name"),
    "reader string, file_name string, modified_at timestamp, stamp bigint, digest decimal(38,0), loaded_in int",
)


def quarantine_table_name(layout: Layout) -> str:
    """Return the name of the table that stores a feed's malformed records."""
    return f"{layout.feed}_quarantine"


def rejects_table_name(layout: Layout) -> str:
    """Return the name of the table that stores a feed's parsed but rejected records, pending revalidation."""
    return f"{layout.feed}_open_rejects"


def versions_table_name(layout: Layout) -> str:
    """Return the name of the table that stores each file version's records for comparison with the next version."""
    return f"{layout.feed}_versions"


class FeedBatch(NamedTuple):
    """The `records` to validate in this run, and the earlier rejects that remain pending (`waiting`)."""

    records: DataFrame
    waiting: DataFrame


class DropFolderSnapshot:
    """One run's view of a drop folder: the files of the given feeds, or those matching `pattern` for a single feed.

    A job that posts to a `target`, such as a period, ingests each file once per target. `streamed` holds the lines
    that a file stream delivered to this run. File streams never deliver a path twice, so replaced files are read here.
    """

    def __init__(
        self,
        run: Run,
        layouts: Sequence[Layout],
        source: str,
        archive: str | None = None,
        pattern: str | None = None,
        target: str | None = None,
        streamed: DataFrame | None = None,
    ) -> None:
        self._run = run
        self._source = source
        self._archive = archive
        self._streamed = streamed
        self._patterns = (
            [pattern] if pattern else [layout.file_pattern for layout in layouts]
        )
        self._reader = run.job if target is None else f"{run.job}.{target}"

        ingested = INGESTED_FILES.read(run.store).filter(col("reader") == self._reader)
        listing = list_folder(run.store.spark, source, self._patterns)
        listing = listing.join(
            ingested.selectExpr("file_name", "struct(*) AS taken"), "file_name", "left"
        )
        self._delivered: set[int] = set()
        if streamed is not None:
            versions, cutoff = streamed.selectExpr(
                "collect_set(file_version)", "max(unix_micros(modified_at))"
            ).first()
            self._delivered = set(versions)
            if versions:
                # The stream delivers new files oldest first. Defer undelivered files to their own micro-batch.
                listing = listing.filter(
                    f"taken IS NOT NULL OR unix_micros(modified_at) <= {cutoff}"
                )
        listing = listing.withColumn("touched", expr("NOT stamp <=> taken.stamp"))
        self._touched = materialize(
            run.counted(listing, skipped_files="NOT touched")
        ).filter("touched")
        self._pieces = {
            version for (version,) in self._touched.select(explode("pieces")).collect()
        }

    def is_empty(self) -> bool:
        """Return whether all files are unchanged. The run has written nothing at this point."""
        return not self._pieces

    def records(self, layout: Layout) -> DataFrame:
        """Return the feed's valid records from new file versions, and quarantine the malformed ones."""
        parsed = (parse_records if len(self._patterns) == 1 else feed_records)(
            self._new_lines, layout
        )
        parsed = materialize(
            self._run.counted(parsed, records="true", quarantined="problem IS NOT NULL")
        )
        self._run.append(
            quarantine_table_name(layout), self._run.stamp(quarantined(parsed))
        )
        return filter_valid_records(parsed)

    def changes(self, layout: Layout) -> DataFrame:
        """Return `records` plus the withdrawn records, each with its `change` since the file's previous version.

        The history scan is pruned to the runs that loaded the replaced versions.
        """
        records = self.records(layout)
        run = self._run
        table = versions_table_name(layout)
        run.append(
            table,
            records.withColumn("loaded_in", lit(run.version)),
            self._reader,
            by=["loaded_in"],
        )
        all_added = records.withColumn("change", lit(ADDED))
        replaced = self._files.filter("NOT resent AND taken IS NOT NULL").select(
            "file_name", "taken.loaded_in"
        )
        if not (
            run.store.has(table)
            and (versions := replaced.select(collect_set("loaded_in")).first()[0])
        ):
            return all_added
        stored = run.store.read(table, scope=self._reader, since=min(versions)).filter(
            col("loaded_in").isin(versions)
        )
        previous = join_skewed(
            stored, replaced, ["file_name", "loaded_in"], "left_semi"
        ).drop("loaded_in")
        diff = compare_versions(
            previous,
            join_skewed(records, replaced, "file_name", "left_semi"),
            layout.fields,
        )
        return materialize(
            join_skewed(all_added, replaced, "file_name", "left_anti").unionByName(diff)
        )

    def delivery(self, layout: Layout, reprocess: bool = False) -> FeedBatch:
        """Return a batch of `records` plus the rejects of resent files, or of all files if `reprocess` is set.

        A new file version discards the previous version's rejects. Call `hold_back` after validating the batch.
        """
        records = self.records(layout)
        store = self._run.store
        if self._reader not in store.scopes(rejects_table_name(layout)):
            return FeedBatch(records, records.limit(0))
        rejects = store.read(rejects_table_name(layout), scope=self._reader)
        rejects = join_skewed(
            rejects, self._files.select("file_name", "resent"), "file_name"
        )
        to_retry = rejects.filter(coalesce("resent", lit(reprocess))).drop("resent")
        pending = rejects.filter(isnull("resent") & lit(not reprocess)).drop("resent")
        return FeedBatch(records.unionByName(to_retry), pending)

    def hold_back(
        self, layout: Layout, rejected: DataFrame, pending: DataFrame
    ) -> None:
        """Overwrite the open rejects with this run's rejects plus those still pending."""
        open_rejects = pending.unionByName(rejected.select(*pending.columns))
        self._run.replace(rejects_table_name(layout), open_rejects, scope=self._reader)

    @cached_property
    def _lines(self) -> DataFrame:
        versions_to_scan = self._pieces - self._delivered
        scanned = scan_folder(
            self._run.store.spark, self._source, self._patterns, versions_to_scan
        )
        scanned = materialize(scanned) if versions_to_scan else scanned
        if self._streamed is not None:
            scanned = scanned.unionByName(
                self._streamed.filter(file_version_in(self._pieces))
            )
        return add_line_numbers(scanned)

    @cached_property
    def _files(self) -> DataFrame:
        """New and modified files, upserted as ingested. Files changed since the listing are deferred to a later run."""
        files = self._touched.join(compute_content_digests(self._lines), "file_name")
        files = files.withColumn("resent", expr("digest <=> taken.digest"))
        files = materialize(
            self._run.counted(files, files="NOT resent", skipped_files="resent")
        )
        loaded_in = expr(
            f"IF(resent, taken.loaded_in, {self._run.version}) AS loaded_in"
        )
        metadata_cols = ("file_name", "modified_at", "stamp", "digest")
        INGESTED_FILES.upsert(
            self._run,
            files.select(lit(self._reader).alias("reader"), *metadata_cols, loaded_in),
        )
        return files

    @cached_property
    def _new_lines(self) -> DataFrame:
        lines = join_skewed(
            self._lines,
            self._files.filter("NOT resent").select("file_name"),
            "file_name",
            "left_semi",
        )
        archive_files(self._run, lines, self._archive)
        return lines


def archive_files(run: Run, lines: DataFrame, archive: str | None) -> None:
    """Copy the files, preserving line endings, to a new folder under `archive` that can be reused as a drop folder.

    The folder stays hidden until the run is published, so a failed run archives nothing.
    """
    if archive is not None:
        folder_name = f"{run.context.started_at:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:12]}"
        draft = Location(run.store.spark, f"{archive}/.{folder_name}.draft")
        run.start(
            lambda: write_files(
                lines.withColumn("line_text", lines["raw_text"]),
                draft.uri,
                line_end="\n",
            )
        )
        run.once_published.append(lambda: draft.rename(folder_name))


def get_logged_lines(tables: Tables, *layouts: Layout) -> DataFrame:
    """Return the lines logged in `feed_lines` for the given feeds' files."""
    return tables.feed_lines.filter(
        reduce(or_, (layout.owns_file() for layout in layouts))
    )


def prepare_drop_folders(
    tables: Tables,
    *layouts: Layout,
    source: str | None = None,
    archive: str | None = None,
) -> dict[str, str]:
    """Return `source` and `archive`, defaulting to scratch folders. A default source is seeded with logged files."""
    if source is None:
        source = new_scratch_path(tables.spark, "drop")
        write_files(get_logged_lines(tables, *layouts), source)
    return {
        "source": source,
        "archive": archive or new_scratch_path(tables.spark, "archive"),
    }
