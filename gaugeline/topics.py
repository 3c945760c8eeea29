"""The two document types that a feed publishes, and the fields declared for each."""

from dataclasses import dataclass

EPOCHS = ("start_epoch", "end_epoch")


@dataclass(frozen=True)
class Topic:
    """Per-topic configuration, which lets both topics share one code path.

    Attributes:
        label: Short name used in all outputs.
        wire_name: Topic name that publishers use in a posting.
        documents_table: Store table with one row per document.
        rows_table: Store table with one row per document element.
        max_rows: Maximum number of elements per document. Larger documents are rejected.
        names: Declared string fields.
        measures: Declared numeric fields, excluding the two epochs.
    """

    label: str
    wire_name: str
    documents_table: str
    rows_table: str
    max_rows: int
    names: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        """All declared fields, in column order."""
        return (*self.names, *EPOCHS, *self.measures)

    def columns(
        self, name: str = "string", epoch: str = "bigint", measure: str = "double"
    ) -> str:
        """Return the declared fields as DDL, using the given data type for each field group."""
        field_groups = ((self.names, name), (EPOCHS, epoch), (self.measures, measure))
        return ", ".join(
            f"{field} {dtype}" for fields, dtype in field_groups for field in fields
        )


# Topic names and field names below are the publishers' wire format.
INDEXER = Topic(
    label="indexer",
    wire_name="gateway_indexer_attempt_qos_5_minutes_prod_v3",
    documents_table="indexer_payloads",
    rows_table="attempt_rows",
    max_rows=16384,
    names=(
        "indexer_wallet",
        "indexer_url",
        "subgraph_deployment_ipfs_hash",
        "chain",
        "gateway_id",
    ),
    measures=(
        "query_count",
        "num_indexer_200_responses",
        "proportion_indexer_200_responses",
        "avg_indexer_latency_ms",
        "max_indexer_latency_ms",
        "stdev_indexer_latency_ms",
        "avg_indexer_blocks_behind",
        "max_indexer_blocks_behind",
        "avg_query_fee",
        "max_query_fee",
        "total_query_fees",
    ),
)

QUERY = Topic(
    label="query",
    wire_name="gateway_query_result_qos_5_minutes_prod_v3",
    documents_table="query_payloads",
    rows_table="result_rows",
    max_rows=8192,
    names=("subgraph_deployment_ipfs_hash", "chain", "gateway_id"),
    measures=(
        "query_count",
        "gateway_query_success_rate",
        "user_attributed_error_rate",
        "avg_gateway_latency_ms",
        "max_gateway_latency_ms",
        "stdev_gateway_latency_ms",
        "avg_query_fee",
        "max_query_fee",
        "total_query_fees",
        "most_recent_query_ts",
    ),
)

TOPICS = (INDEXER, QUERY)
