"""Jobs that transform the landing area's transactions and fetched JSON into typed rows and metrics.

When ``documents_dir`` is given, a job reads documents from the JSON files in that directory instead
of from the ``fetched_documents`` table.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import calls, documents, facts, proof, rollups, trust
from gaugeline.operators.calls import CALL_KEY
from gaugeline.operators.documents import Resolution
from gaugeline.operators.postings import DOCUMENT_KEY
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sources.commits import Commits
from gaugeline.sources.document_files import (
    document_inventory,
    read_document_files,
    report_unreadable,
)
from gaugeline.sources.ingested import IngestedDocuments
from gaugeline.sources.parquet import publish, publish_by_day
from gaugeline.sources.tables import Tables
from gaugeline.topics import INDEXER, QUERY, TOPICS, Topic
from gaugeline.workspace import run_in_parallel, materialize, output_folder

# Landed documents have no storage slot yet, so they are ordered by their source calls.
LANDED_DOCUMENT_KEY = ("block_number", "source_log_index", "cid")

_OWNED_DOCUMENT_KEY = [*DOCUMENT_KEY, "source_log_index"]


def landed_calls(landing: Tables) -> DataFrame:
    """Return the landed calls to declared feeds, without deduplicating them."""
    return calls.extract_contract_calls(
        landing["landed_transactions"], landing["feeds"]
    )


def landed_requests(landing: Tables, topics: Sequence[Topic] = TOPICS) -> DataFrame:
    """Build document requests from the landed calls for the given topics."""
    references = calls.namings(calls.decode_calls(landed_calls(landing)))
    return calls.build_document_requests(
        references.filter(F.col("topic").isin([topic.label for topic in topics]))
    )


def _requests_with_digests(
    landing: Tables, topics: Sequence[Topic] = TOPICS
) -> DataFrame:
    return documents.with_digests(
        landed_requests(landing, topics), landing["digest_manifest"]
    )


def contract_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct top-level transactions to declared feeds, including unknown selectors."""
    return landed_calls(Tables(spark, data_dir)).drop("block_hash").distinct()


def ingest_calls(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append landed transactions to the raw and decoded call tables and return the decoded table.

    Previously ingested calls are skipped, so the job is idempotent.
    """
    commits = Commits(spark, f"{output_folder(spark, output_dir)}/ingested_calls")
    raw_calls = contract_calls(spark, data_dir)
    new_calls = materialize(
        raw_calls.join(commits.read("raw_calls", raw_calls.schema), CALL_KEY, "anti")
    )
    decoded_calls = calls.decode_calls(new_calls)
    if not new_calls.isEmpty():
        commits.append({"raw_calls": new_calls, "calls": decoded_calls})
    return commits.read("calls", decoded_calls.schema)


def document_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fetch request per topic, block and CID, owned by the first call referencing it."""
    requests = landed_requests(Tables(spark, data_dir))
    return requests.select(
        *DOCUMENT_KEY, "source_log_index", "feed", "tx_from", "naming_calls"
    )


def scan_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List a directory's plain and gzipped JSON documents with their sizes, digests and lengths.

    Archives that cannot be decompressed are published as ``unreadable_documents``.
    """
    report_unreadable(spark, data_dir, output_dir)
    return document_inventory(read_document_files(spark, data_dir))


def verified_documents(
    spark: SparkSession, data_dir: str, *, documents_dir: str | None = None
) -> DataFrame:
    """Check whether each requested document was fetched and matches its manifest digest."""
    landing = Tables(spark, data_dir, documents_dir=documents_dir)
    requests = landed_requests(landing)
    return documents.verify(
        requests, landing["fetched_documents"], landing["digest_manifest"]
    )


def cid_proof(
    spark: SparkSession, data_dir: str, *, documents_dir: str | None = None
) -> DataFrame:
    """Verify each archived document directly against its content identifier, without a manifest."""
    archived_documents = Tables(spark, data_dir, documents_dir=documents_dir)[
        "archived_documents"
    ]
    return proof.get_cid_statuses(archived_documents)


def build_verified_manifest(
    spark: SparkSession, data_dir: str, *, documents_dir: str | None = None
) -> DataFrame:
    """Build a digest manifest from CID-verified documents, for publishers that do not supply one."""
    proofs = proof.verify_cids(
        Tables(spark, data_dir, documents_dir=documents_dir)["fetched_documents"]
    )
    return proofs.filter("status = 'proven'").select("cid", "sha256")


def refused_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    documents_dir: str | None = None,
) -> DataFrame:
    """Quarantine verified documents that fail schema validation, and publish counts per topic."""
    output_dir = output_folder(spark, output_dir)
    landing = Tables(spark, data_dir, documents_dir=documents_dir)
    outcomes = documents.validate_requests(
        _requests_with_digests(landing), landing["fetched_documents"]
    )
    quarantined = publish(documents.refusals(outcomes), output_dir, "refused_documents")
    counts = quarantined.groupBy("topic").agg(F.count("*").alias("documents"))
    publish(counts, output_dir, "refused_document_counts")
    return quarantined


def ingest_topic(
    landing: Tables, topic: Topic, output_dir: str | None = None
) -> DataFrame:
    """Ingest a topic's verified, valid documents and typed rows; return all rows ingested so far.

    Documents that a previous run stored or quarantined are skipped before parsing.
    """
    ingested_dir = f"{output_folder(landing.spark, output_dir)}/ingested_documents"
    ingested = IngestedDocuments(landing.spark, ingested_dir)
    processed = ingested.settled().withColumn("settled", F.lit(True))
    requests = documents.with_digests(
        landed_requests(landing, [topic]).join(processed, DOCUMENT_KEY, "left"),
        landing["digest_manifest"],
    )
    pending = requests.filter("settled IS NULL").select(
        *_OWNED_DOCUMENT_KEY, "feed", "sha256"
    )
    ingested.add(
        namings=requests.join(ingested.namings(), _OWNED_DOCUMENT_KEY, "anti"),
        parsed=documents.parse_requested(
            pending, landing["fetched_documents"], [topic]
        ),
    )
    return ingested.rows(topic)


def ingest_attempt_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    documents_dir: str | None = None,
) -> DataFrame:
    """Ingest the indexer topic, from landed transactions and JSON to verified, typed rows."""
    return ingest_topic(
        Tables(spark, data_dir, documents_dir=documents_dir), INDEXER, output_dir
    )


def ingest_result_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    documents_dir: str | None = None,
) -> DataFrame:
    """Ingest the gateway topic, from landed transactions and JSON to verified, typed rows."""
    return ingest_topic(
        Tables(spark, data_dir, documents_dir=documents_dir), QUERY, output_dir
    )


def filter_by_publishers(
    rows: DataFrame, publishers: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep requests or rows owned by an allowlisted publisher; ``anti`` inverts the filter."""
    return rows.join(publishers.selectExpr("address AS tx_from"), "tx_from", how)


def landed_attempts(resolution: Resolution, publishers: DataFrame) -> DataFrame:
    """Build five-minute facts from resolved documents with the store's trust and dedup rules."""
    trusted_rows = trust.with_day(
        filter_by_publishers(resolution.rows(INDEXER), publishers)
    )
    deduplicated = trust.keep_first_document_per_bucket(
        trusted_rows, order=LANDED_DOCUMENT_KEY
    )
    return facts.indexer_attempts(deduplicated, (*LANDED_DOCUMENT_KEY, "element"))


def landed_indexer_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    documents_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the end-to-end pipeline on the landing area to compute daily metrics per indexer.

    Also publishes the quarantined documents, documents from unlisted senders, and the
    deduplicated fact rows.
    """
    output_dir = output_folder(spark, output_dir)
    landing = Tables(spark, data_dir, documents_dir=documents_dir)
    requests = _requests_with_digests(landing, [INDEXER])
    resolution = documents.resolve_requests(
        requests, landing["fetched_documents"], [INDEXER]
    )
    untrusted = filter_by_publishers(
        resolution.documents, landing["publishers"], "anti"
    )
    rejected = untrusted.select(*DOCUMENT_KEY, "tx_from", "row_count")
    attempts = landed_attempts(resolution, landing["publishers"])
    published_attempts, *_ = run_in_parallel(
        spark,
        [
            partial(publish_by_day, attempts, output_dir, "landed_indexer_attempts"),
            partial(
                publish, resolution.refusals, output_dir, "landed_refused_documents"
            ),
            partial(publish, rejected, output_dir, "landed_rejected_documents"),
        ],
    )
    daily_metrics = rollups.indexer_daily(published_attempts, settings)
    return publish_by_day(daily_metrics, output_dir, "landed_indexer_daily")
