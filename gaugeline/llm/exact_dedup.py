"""Exact deduplication as a stateful streaming query, using only built-in functions.

Documents arrive in batches (the ``delivery`` column), which are appended to a content store. A
streaming aggregation over that store keeps one RocksDB entry per digest, with no expiry: the id of
the first document with that digest, the location of its text, and an occurrence count. The state
holds no text. When a digest recurs, the first text is fetched by its locator and compared byte for
byte, so a hash collision cannot merge different texts.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.corpus import hint_shuffle_hash, prepare_texts
from gaugeline.llm.scratch import (
    materialize_for_application,
    scratch_folder,
    scratch_space,
)
from gaugeline.operators.relational import join_matching_nulls
from gaugeline.operators.sieve import bloom_prefilter
from gaugeline.sources import files
from gaugeline.sources.commits import Commits
from gaugeline.sources.parquet import read_parquet
from gaugeline.workspace import materialize

# Any whitespace run except a single space, which is by far the most common and needs no rewriting.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"

_CONTENT_SCHEMA = "delivery int, doc_id bigint, digest string, text string"
_RESULT_SCHEMA = "doc_id bigint, digest string, other_text string"
_STATE_STORE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "200",
    # The query stops after each batch, so executors should not keep its state loaded.
    "unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as lowercase hex."""
    return F.sha2(text, 256)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after collapsing whitespace runs to a single space.

    Null text is treated as empty, and texts are compared in full regardless of length. The smallest
    id in each group is kept. Rows with a null id are dropped, duplicate rows count once, other
    columns are ignored, and empty input returns no rows. See :meth:`DedupStream.groups` for the
    output schema.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "exact-dedup") as folder, scratch_space(spark):
        stream = DedupStream(spark, folder)
        stream.add(docs)
        return materialize_for_application(stream.groups())


class DedupStream:
    """Incrementally deduplicates documents against everything previously added to ``folder``.

    Supports a single writer. The cost of a batch depends on its own documents and on the earlier
    batches they duplicate. A new instance on the same folder resumes from the checkpoint, including
    after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.folder = folder
        self.digest = digest
        self._verdicts = Commits(spark, f"{folder}/verdicts")

    def add(self, docs: DataFrame) -> None:
        """Append a batch of ``doc_id`` and ``text`` rows, and block until it is processed."""
        batch_id = len(files.list_names(self.spark, f"{self.folder}/content"))
        if batch_id and not files.exists(
            self.spark, f"{self.folder}/state/commits/{batch_id - 1}"
        ):
            self._drain()
        text = F.regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        )
        content = prepare_texts(docs).select(
            F.lit(batch_id).alias("delivery"), "doc_id", text
        )
        staging_path = f"{self.folder}/incoming-{uuid.uuid4().hex}"
        hashed = content.withColumn("digest", self.digest(F.col("text")))
        hashed.write.parquet(staging_path, compression="zstd")
        # The rename publishes all files atomically, so they form exactly one micro-batch.
        files.rename(self.spark, staging_path, self._delivery(batch_id))
        self._drain()

    def groups(self) -> DataFrame:
        """Return the duplicate group of each document added so far, one row per document.

        The columns are ``doc_id``; ``keep_id``, the smallest id with the same text; ``group_size``;
        ``kept``, whether the two ids are equal; and the ``digest`` of the normalised text.
        """
        members = materialize(
            self._verdicts.read("verdicts", _RESULT_SCHEMA).distinct()
        )
        group_keys = ["digest", "other_text"]
        groups = members.groupBy(*group_keys).agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        return join_matching_nulls(members, groups, group_keys).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )

    def _delivery(self, batch_id: int | str) -> str:
        return f"{self.folder}/content/{batch_id}"

    def _drain(self) -> None:
        session = self.spark.newSession()
        partitions_key = "spark.sql.shuffle.partitions"
        session.conf.set(partitions_key, self.spark.conf.get(partitions_key))
        for name, value in _STATE_STORE_CONF.items():
            session.conf.set(f"spark.sql.streaming.stateStore.{name}", value)
        state_updates = (
            session.readStream.schema(_CONTENT_SCHEMA)
            .parquet(self._delivery("*"))
            .select("digest", _locator().alias("locator"))
            .groupBy("digest")
            .agg(F.min("locator").alias("first"), F.count("*").alias("seen"))
        )
        query = (
            state_updates.writeStream.outputMode("update")
            .foreachBatch(self._judge)
            .option("checkpointLocation", f"{self.folder}/state")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _judge(self, state_updates: DataFrame, batch_id: int) -> None:
        """Write a batch's digests, plus any text that differs from its digest's first text."""
        spark = self.spark
        with scratch_space(spark):
            repeated = materialize(state_updates.filter("seen > 1").drop("seen"), spark)
            first_batch_ids = {
                row[0] for row in repeated.select("first.delivery").distinct().collect()
            }
            paths = [self._delivery(i) for i in sorted(first_batch_ids | {batch_id})]
            stored = read_parquet(spark, _CONTENT_SCHEMA, paths).withColumn(
                "locator", _locator()
            )
            is_first = F.col("locator") == F.col("first")
            is_new = F.col("delivery") == batch_id
            matched = bloom_prefilter(stored, repeated, "digest").join(
                hint_shuffle_hash(repeated), "digest"
            )
            candidates = materialize(matched.filter(is_first | is_new))
            first_texts = candidates.filter(is_first).select(
                "digest", F.col("text").alias("first_text")
            )
            collisions = (
                candidates.filter(~is_first)
                .join(first_texts, "digest")
                .filter(
                    F.col("text").cast("binary") != F.col("first_text").cast("binary")
                )
                .select("doc_id", F.col("text").alias("other_text"))
            )
            new_docs = read_parquet(spark, _CONTENT_SCHEMA, [self._delivery(batch_id)])
            results = new_docs.select("doc_id", "digest").join(
                collisions, "doc_id", "left"
            )
            self._verdicts.append({"verdicts": results}, name=str(batch_id))


def _locator() -> Column:
    """Return a struct that locates a stored text. The minimum locator is the first occurrence."""
    return F.struct("delivery", "doc_id", F.col("_metadata.file_name").alias("file"))
