"""Jobs that append to and compact the store.

The store's base files are immutable. New calls, documents and rows are committed under
``<output_dir>/store_additions``. Pass the data directory as ``output_dir`` to make them visible to
all other jobs as part of the store.
"""

import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import calls, documents, postings, storing
from gaugeline.operators.calls import CALL_KEY, OWNER_COLUMNS
from gaugeline.operators.documents import Resolution
from gaugeline.operators.postings import DOCUMENT_KEY
from gaugeline.operators.relational import union_all
from gaugeline.operators.trust import block_range
from gaugeline.plans.ingest import landed_calls
from gaugeline.plans.views import Views
from gaugeline.sources.day_index import BASE_COMMIT
from gaugeline.sources.parquet import publish, read_parquet
from gaugeline.sources.schemas import STORE_TABLES
from gaugeline.sources.tables import SEALED_PREFIX, Tables, add_to_store
from gaugeline.topics import TOPICS
from gaugeline.workspace import materialize, output_folder


def _plan_commits(
    store: Tables,
    resolution: Resolution,
    new_calls: DataFrame | None = None,
    parts: int = 1,
) -> Iterator[tuple[dict[str, DataFrame], int]]:
    """Split the store additions into at most ``parts`` commits over consecutive block ranges.

    Yields each commit's tables and ``_seq``. All calls go into the first commit, because a
    document is only trusted once its source call is stored.
    """
    occupied_slots = storing.get_occupied_slots(store)
    first_seq = store.last_seq() + 1
    call_tables = {}
    if new_calls is not None and not new_calls.isEmpty():
        call_tables["payload_calls"] = storing.to_stored_calls(new_calls, first_seq)
        occupied_slots = union_all([occupied_slots, new_calls.select(*CALL_KEY)])

    min_block, max_block = block_range(resolution.documents)
    if min_block > max_block:
        if call_tables:
            yield call_tables, first_seq
        return
    block = F.col("block_number")
    occupied_in_range = occupied_slots.filter(block.between(min_block, max_block))
    documents_with_slots = materialize(
        storing.assign_slots(resolution.documents, occupied_in_range)
    )
    blocks_per_commit = (max_block - min_block) // parts + 1
    rows_by_topic = {
        topic: storing.to_string_fields(resolution.rows(topic), topic)
        for topic in TOPICS
    }
    for seq, start in enumerate(
        range(min_block, max_block + 1, blocks_per_commit), first_seq
    ):
        batch = documents_with_slots.filter(
            block.between(start, start + blocks_per_commit - 1)
        )
        tables = storing.build_store_additions(rows_by_topic, batch, seq)
        yield call_tables | tables if seq == first_seq else tables, seq


def merge_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    parts: int = 1,
    max_commits: int | None = None,
) -> DataFrame:
    """Merge newly landed calls, documents and rows into the store, and report document statuses.

    The work is split into ``parts`` commits, so a run that is interrupted or stops after
    ``max_commits`` loses at most one commit's work. The next run adds only what is still missing.
    """
    output_dir = output_folder(spark, output_dir)
    store = Tables(spark, data_dir, merged_dir=output_dir)
    decoded_calls = materialize(calls.decode_calls(landed_calls(store)).distinct())
    block_filter = F.col("block_number").between(*block_range(decoded_calls))
    new_calls = decoded_calls.join(
        store["payload_calls"].filter(block_filter), CALL_KEY, "anti"
    )
    requests = documents.with_digests(
        _flag_stored_documents(
            calls.build_document_requests(calls.namings(decoded_calls)),
            store,
            block_filter,
            "present",
        ),
        store["digest_manifest"],
    )
    resolution = documents.resolve_requests(
        requests.filter("present IS NULL"), store["fetched_documents"]
    )

    commits = _plan_commits(store, resolution, new_calls, parts)
    for tables, seq in islice(commits, max_commits):
        add_to_store(store, tables, seq)

    outcomes = union_all([requests.filter("present"), resolution.outcomes])
    merged_store = Tables(spark, data_dir, merged_dir=output_dir)
    report = _merge_report(
        _flag_stored_documents(outcomes, merged_store, block_filter, "held")
    )
    return publish(report, output_dir, "merge_report")


def _flag_stored_documents(
    requests: DataFrame, store: Tables, block_filter: Column, flag_name: str
) -> DataFrame:
    """Add a flag column that is true if the document exists in the store, verified or not."""
    records = postings.document_records(store).filter(block_filter)
    stored_keys = records.selectExpr(*DOCUMENT_KEY, f"true AS {flag_name}").distinct()
    return requests.join(stored_keys, DOCUMENT_KEY, "left")


def _merge_report(requests: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("present"), "already_present")
        .when(F.col("held"), "stored")
        .when(F.col("outcome") == "resolved", "left_for_next_run")
        .when(F.col("outcome") == "refused", "refused")
        .otherwise("unresolved")
    )
    return requests.groupBy("topic", status.alias("fate")).agg(
        F.count("*").alias("documents")
    )


def resume_ingest_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the landing area in two runs, stopping the first halfway, and list all documents.

    The second run resumes from committed state only, so this also exercises failure recovery.
    """
    output_dir = output_folder(spark, output_dir)
    merge_landing(spark, data_dir, output_dir=output_dir, parts=2, max_commits=1)
    merge_landing(spark, data_dir, output_dir=output_dir)
    merged_store = Tables(spark, data_dir, merged_dir=output_dir)
    return storing.build_store_inventory(merged_store, before=Tables(spark, data_dir))


def resolve_backlog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Retry the store's unresolved postings against newly fetched documents.

    Resolved documents are stored under their posting's block, and postings that remain unresolved
    are published as ``backlog``. Returns the outcome for each retried document.
    """
    output_dir = output_folder(spark, output_dir)
    store = Tables(spark, data_dir, merged_dir=output_dir)
    views = Views(store)
    # As elsewhere, the first call in a block to reference a document owns it, regardless of sender.
    backlog = (
        postings.unpack_payloads(views.calls_with_senders)
        .filter("cid IS NOT NULL")
        .withColumnRenamed("log_index", "source_log_index")
        .join(views.stored_documents, DOCUMENT_KEY, "anti")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.min(F.struct(*OWNER_COLUMNS)).alias("owner"),
            F.bool_or("listed").alias("posted"),
        )
        .filter("posted")
        .select(*DOCUMENT_KEY, "owner.*")
    )
    requests = documents.with_digests(backlog, store["digest_manifest"])
    resolution = documents.resolve_requests(requests, store["fetched_documents"])
    for tables, seq in _plan_commits(store, resolution):
        add_to_store(store, tables, seq)

    outcomes = resolution.outcomes
    unresolved = outcomes.filter("outcome != 'resolved'")
    publish(
        unresolved.select(*DOCUMENT_KEY, "feed", "outcome", "reason"),
        output_dir,
        "backlog",
    )
    row_count = F.when(F.col("outcome") == "resolved", F.col("elements")).otherwise(0)
    return outcomes.select(*DOCUMENT_KEY, "outcome", row_count.alias("row_count"))


def compact_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    segment_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Compact the store and its additions into segments of consecutive blocks and summarize them.

    The segments are written as one commit that atomically replaces its inputs, so readers always
    see each row exactly once. A store that is already compacted is left unchanged.
    """
    output_dir = output_folder(spark, output_dir)
    store = Tables(spark, data_dir, merged_dir=output_dir)
    prefix = f"{SEALED_PREFIX}{segment_bytes}-"
    commits = [*store.snapshot.commits]
    if len(commits) != 1 or not commits[0].startswith(prefix):
        segments = storing.partition_by_segment(store, segment_bytes)
        commit_name = prefix + uuid.uuid4().hex
        add_to_store(
            store,
            segments,
            store.last_seq(),
            commit_name,
            [BASE_COMMIT, *commits],
            by=["segment"],
        )
    snapshot = Tables(spark, data_dir, merged_dir=output_dir).snapshot
    return storing.segment_summary(
        {
            name: read_parquet(spark, f"{schema}, segment bigint", snapshot.parts(name))
            for name, schema in STORE_TABLES.items()
        }
    )
