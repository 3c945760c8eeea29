"""Storage for ingested documents, their natively typed rows and rejected documents."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.documents import Resolution
from gaugeline.operators.postings import DOCUMENT_KEY
from gaugeline.sources.commits import Commits, Snapshot
from gaugeline.topics import TOPICS, Topic
from gaugeline.workspace import broadcast_if_small

_OWNED_KEY = [*DOCUMENT_KEY, "source_log_index", "feed"]
_OWNED = "topic string, block_number bigint, cid string, source_log_index bigint, feed string"
_FIELDS = dict.fromkeys(
    field for topic in TOPICS for field in topic.columns().split(", ")
)

_SCHEMAS = {
    "namings": _OWNED,
    "documents": f"{_OWNED}, row_count bigint",
    "refusals": "topic string, block_number bigint, cid string, reason string, elements bigint",
    "elements": f"{_OWNED}, element bigint, {', '.join(_FIELDS)}",
}


class IngestedDocuments:
    """Append-only tables that commit a document and its rows atomically. Raw text is not stored.

    An instance reads all tables from one snapshot, taken on first read and refreshed after each
    commit it makes.

    A document is owned by the first call in its block that references it, and that call may arrive
    after the document was stored. Ownership is corrected at read time, without rewriting any rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.commits = Commits(spark, folder)

    def namings(self) -> DataFrame:
        """Return the known references from calls to documents."""
        return self._read("namings")

    def documents(self) -> DataFrame:
        """Return one row per stored document, with its owner."""
        stored_df = self._read("documents").select(*DOCUMENT_KEY, "row_count")
        return stored_df.join(self._owners(), DOCUMENT_KEY).select(
            *stored_df.columns, "owner.feed", "owner.source_log_index"
        )

    def refusals(self) -> DataFrame:
        """Return one row per document that matched its digest but failed validation."""
        return self._read("refusals")

    def refusal_counts(self) -> DataFrame:
        """Count the documents rejected so far, per topic and reason."""
        return (
            self.refusals()
            .groupBy("topic", "reason")
            .agg(F.count("*").alias("documents"))
        )

    def settled(self) -> DataFrame:
        """Return the key (topic, block and cid) of every stored or rejected document."""
        stored_keys_df = self._read("documents").select(*DOCUMENT_KEY)
        return stored_keys_df.union(self.refusals().select(*DOCUMENT_KEY))

    def elements(self, topic: Topic) -> DataFrame:
        """Return one row per element of the topic's stored documents, as originally written."""
        topic_df = self._read("elements").filter(F.col("topic") == topic.label)
        return topic_df.filter("element IS NOT NULL").select(
            *_OWNED_KEY, "element", *topic.fields
        )

    def rows(self, topic: Topic) -> DataFrame:
        """Return the topic's :meth:`elements` with their current owning feed and call."""
        owners_df = self._read("documents").join(self._owners(), DOCUMENT_KEY)
        changed_df = owners_df.filter("owner.source_log_index < source_log_index")
        corrections_df = broadcast_if_small(changed_df.select(*DOCUMENT_KEY, "owner"))
        return (
            self.elements(topic)
            .join(corrections_df, DOCUMENT_KEY, "left")
            .selectExpr(
                "nvl(owner.feed, feed) AS feed",
                "block_number",
                "nvl(owner.source_log_index, source_log_index) AS source_log_index",
                "cid",
                "element",
                *topic.fields,
            )
        )

    def add(
        self, namings: DataFrame, parsed: DataFrame, commit_name: str | None = None
    ) -> None:
        """Commit document references and the output of ``parse_requested``.

        Does nothing if ``commit_name`` is already committed. The typed rows are written directly
        into the commit, then read back to derive its document and rejection tables.
        """
        if commit_name and self.commits.has(commit_name):
            return
        with self.commits.draft(commit_name) as draft:
            resolution = Resolution(draft.write("elements", parsed))
            draft.write_all(
                {
                    "namings": namings.select(*_OWNED_KEY),
                    "documents": resolution.documents.select(*_OWNED_KEY, "row_count"),
                    "refusals": resolution.refusals,
                }
            )
        self.commits.fold(_SCHEMAS)
        self._snapshot = self.commits.snapshot()

    @cached_property
    def _snapshot(self) -> Snapshot:
        return self.commits.snapshot()

    def _owners(self) -> DataFrame:
        first_call = F.min(F.struct("source_log_index", "feed")).alias("owner")
        return self.namings().groupBy(*DOCUMENT_KEY).agg(first_call)

    def _read(self, table: str) -> DataFrame:
        return self._snapshot.read(table, _SCHEMAS[table])
