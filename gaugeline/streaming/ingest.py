"""Streaming ingestion of transactions, fetched documents and digests.

A document needs a call, a digest and a fetch matching that digest, which can arrive in any order
and with any delay. The only state carried between batches is the list of pending requests. A
separate, narrow *ledger* records which document references, fetches and digests have arrived, and
each batch looks up only its own cids there. The ledger stores no content: fetches are re-read from
their source files, so input files must not be moved or deleted.
"""

import json
from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.measures import sum_columns
from gaugeline.operators import calls, documents, storing
from gaugeline.operators.calls import CALL_KEY, OWNER_COLUMNS
from gaugeline.operators.documents import Resolution
from gaugeline.operators.postings import DOCUMENT_KEY, document_records
from gaugeline.operators.relational import union_all
from gaugeline.operators.sieve import bloom_prefilter
from gaugeline.operators.trust import block_range
from gaugeline.plans.views import Views
from gaugeline.sources import files
from gaugeline.sources.commits import Commits
from gaugeline.sources.ingested import IngestedDocuments
from gaugeline.sources.schemas import SCHEMAS
from gaugeline.sources.tables import Tables, add_to_store, store_additions
from gaugeline.streaming.job import StreamingJob
from gaugeline.topics import TOPICS
from gaugeline.workspace import materialize

_DOCUMENT_SCHEMA = "topic string, block_number bigint, cid string"
_REFERENCE_SCHEMA = (
    f"{_DOCUMENT_SCHEMA}, source_log_index bigint, feed string, tx_from string, block_hash string, "
    "block_timestamp bigint, tx_hash string"
)
_LEDGER_SCHEMAS = {
    "namings": _REFERENCE_SCHEMA,
    "fetches": "cid string, sha256 string, shelf int",
    "digests": SCHEMAS["digest_manifest"],
}
_PLACEMENT_SCHEMA = f"{_REFERENCE_SCHEMA}, row_count bigint, slot bigint, commit string"
_REJECTION_SCHEMAS = {"refusals": f"{_DOCUMENT_SCHEMA}, reason string, elements bigint"}

_NUM_SHARDS = 1 << 16


def _shard_id() -> Column:
    """Hash the source file name to a bounded shard ID. Filtering on it prunes other shards' files."""
    return F.pmod(F.hash("_metadata.file_name"), F.lit(_NUM_SHARDS))


class _DocumentResolver(StreamingJob):
    """Base job that parses each requested document as soon as it can be verified."""

    @abstractmethod
    def settled(self) -> DataFrame:
        """Return the key (topic, block and cid) of every stored or rejected document."""

    @abstractmethod
    def keep(
        self,
        new_calls_df: DataFrame,
        references_df: DataFrame,
        parsed_df: DataFrame,
        name: str,
    ) -> None:
        """Commit a batch's calls, document references and parsed documents, once per ``name``."""

    def manifest(self, streamed_digests_df: DataFrame) -> DataFrame:
        """Return the digests to verify against, by default those received from the stream."""
        return streamed_digests_df

    def source(self) -> DataFrame:
        calls_df = calls.extract_contract_calls(
            self.arrivals("landed_transactions"), self.tables()["feeds"]
        )
        fetches_df = documents.parse_fetches(self.arrivals("fetched_documents"))
        fetch_metadata_df = fetches_df.select(
            "cid", "sha256", _shard_id().alias("shelf")
        )
        return union_all([calls.decode_calls(calls_df), fetch_metadata_df])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, self.spark)
        commit_name = f"batch-{batch_id}"
        new_calls_df = batch.filter("payload IS NOT NULL").drop(
            "cid", "sha256", "shelf"
        )
        ledger = Commits(self.spark, f"{self.folder}/ledger")
        entries = {
            "namings": calls.namings(new_calls_df),
            "fetches": batch.filter("shelf IS NOT NULL").select(
                "cid", "sha256", "shelf"
            ),
            "digests": batch.filter("payload IS NULL AND shelf IS NULL").select(
                "cid", "sha256"
            ),
        }
        ledger.append(entries, commit_name)
        ledger.fold(_LEDGER_SCHEMAS)
        snapshot = ledger.snapshot()
        references_df, fetches_df, digests_df = (
            snapshot.read(*table) for table in _LEDGER_SCHEMAS.items()
        )

        keys_df = entries["namings"].select(*DOCUMENT_KEY)
        keys_df = materialize(
            keys_df.union(
                self.left_over("waiting", _DOCUMENT_SCHEMA, batch_id)
            ).distinct()
        )
        pending_df = keys_df.join(
            bloom_prefilter(self.settled(), keys_df, "cid"), DOCUMENT_KEY, "left_anti"
        )
        verified_df = (
            documents.get_expected_digests(
                bloom_prefilter(self.manifest(digests_df), keys_df, "cid")
            )
            .join(bloom_prefilter(fetches_df, keys_df, "cid"), ["cid", "sha256"])
            .groupBy("cid", "sha256")
            .agg(F.min("shelf").alias("shelf"))
        )
        owners_df = calls.build_document_requests(
            bloom_prefilter(references_df, keys_df, "cid")
        )
        requests_df = materialize(
            owners_df.join(pending_df, DOCUMENT_KEY).join(verified_df, "cid", "left")
        )
        self.leave_over(
            "waiting",
            requests_df.filter("shelf IS NULL").select(*DOCUMENT_KEY),
            batch_id,
        )

        ready_df = requests_df.filter("shelf IS NOT NULL")
        shard_ids = [row.shelf for row in ready_df.select("shelf").distinct().collect()]
        raw_df = Tables(self.spark, self.arrivals_dir)["fetched_documents"]
        parsed_df = documents.parse_requested(
            ready_df, raw_df.filter(_shard_id().isin(shard_ids))
        )
        self.keep(new_calls_df, entries["namings"], parsed_df, commit_name)


class Ingest(_DocumentResolver):
    """Stores each requested document with its natively typed rows exactly once.

    Each batch checks all pending requests against the data folder's current manifest.
    """

    name = "ingest"

    @property
    def ingested(self) -> IngestedDocuments:
        """The documents, typed rows and rejections written so far."""
        return IngestedDocuments(self.spark, f"{self.folder}/documents")

    def manifest(self, streamed_digests_df: DataFrame) -> DataFrame:
        return self.tables()["digest_manifest"]

    def settled(self) -> DataFrame:
        return self.ingested.settled()

    def keep(
        self,
        new_calls_df: DataFrame,
        references_df: DataFrame,
        parsed_df: DataFrame,
        name: str,
    ) -> None:
        self.ingested.add(references_df, parsed_df, name)

    def result(self) -> DataFrame:
        """Return each stored document with its owner, written row count and total query count."""
        ingested = self.ingested
        elements_df = union_all(ingested.elements(topic) for topic in TOPICS)
        totals_df = elements_df.groupBy(*DOCUMENT_KEY).agg(
            F.count("*").alias("row_count"), *sum_columns("query_count")
        )
        stored_df = ingested.documents().drop("row_count")
        return stored_df.join(totals_df, DOCUMENT_KEY, "left").fillna(0, "row_count")


class IntoStore(_DocumentResolver):
    """Adds incoming calls, documents and rows to the store, one commit per batch.

    Pass the data folder as ``output_dir`` to make each batch visible to SQL and all other jobs.

    A late call can become a document's owner, and a late document can sort before one that this job
    has stored. The batch then also rewrites the commits containing that block's documents, with
    corrected ownership and ordering. Data that has since been sealed is left unchanged.
    """

    name = "into_store"

    def source(self) -> DataFrame:
        return union_all([super().source(), self.arrivals("digest_manifest")])

    def store(self) -> Tables:
        """Return the store tables, including all commits so far."""
        return Tables(self.spark, self.data_dir, merged_dir=self.output_dir)

    def refusals(self) -> DataFrame:
        """Return the documents that matched their digest but failed validation."""
        return self._quarantine().read("refusals", _REJECTION_SCHEMAS["refusals"])

    def settled(self) -> DataFrame:
        return union_all([document_records(self.store()), self.refusals()]).select(
            *DOCUMENT_KEY
        )

    def keep(
        self,
        new_calls_df: DataFrame,
        references_df: DataFrame,
        parsed_df: DataFrame,
        name: str,
    ) -> None:
        stream_id = json.loads(
            files.read_text(self.spark, f"{self.checkpoint}/metadata")
        )["id"]
        store, prefix = self.store(), f"live-{stream_id}-"
        if store_additions(self.spark, self.output_dir).has(prefix + name):
            return
        resolution = Resolution(materialize(parsed_df))
        self._quarantine().append({"refusals": resolution.refusals}, name)
        self._quarantine().fold(_REJECTION_SCHEMAS)

        min_block, max_block = block_range(
            union_all([new_calls_df, resolution.documents])
        )
        if min_block > max_block:
            return
        block_filter = F.col("block_number").between(min_block, max_block)
        snapshot = store.snapshot
        new_calls_df = new_calls_df.distinct().join(
            store["payload_calls"].filter(block_filter), CALL_KEY, "anti"
        )
        stream_commits = [
            commit for commit in snapshot.commits if commit.startswith(prefix)
        ]
        existing_df = snapshot.read(
            "placements", _PLACEMENT_SCHEMA, stream_commits
        ).filter(block_filter)
        to_reorder_df = materialize(
            storing.find_documents_to_reorder(
                existing_df, references_df, resolution.documents
            )
        )
        affected_commits = {
            row.commit for row in to_reorder_df.select("commit").distinct().collect()
        }

        def read_affected_rows(table: str) -> DataFrame:
            return snapshot.read(table, SCHEMAS[table], affected_commits)

        occupied_df = union_all(
            [
                storing.get_occupied_slots(store).filter(block_filter),
                new_calls_df.select(*CALL_KEY),
            ]
        )
        affected_placements_df = snapshot.read(
            "placements", _PLACEMENT_SCHEMA, affected_commits
        )
        unchanged_df = affected_placements_df.join(to_reorder_df, DOCUMENT_KEY, "anti")
        assigned_df = storing.assign_slots(
            union_all([to_reorder_df, resolution.documents]), occupied_df
        )
        placements_df = materialize(
            union_all([unchanged_df, assigned_df]).select(
                *DOCUMENT_KEY, *OWNER_COLUMNS, "row_count", "slot"
            )
        )
        elements_by_topic = {
            topic: union_all(
                storing.to_string_fields(df, topic)
                for df in (resolution.rows(topic), read_affected_rows(topic.rows_table))
            )
            for topic in TOPICS
        }
        seq = store.last_seq() + 1
        tables = storing.build_store_additions(elements_by_topic, placements_df, seq)
        tables["payload_calls"] = read_affected_rows("payload_calls").unionByName(
            storing.to_stored_calls(new_calls_df, seq)
        )
        tables["placements"] = placements_df.withColumn("commit", F.lit(prefix + name))
        add_to_store(store, tables, seq, prefix + name, replaces=affected_commits)

    def result(self) -> DataFrame:
        """Return daily metrics per indexer over the entire store, including ingested data."""
        return Views(self.store(), self.settings).indexer_daily

    def _quarantine(self) -> Commits:
        return Commits(self.spark, f"{self.folder}/refusals")
