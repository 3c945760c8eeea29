"""Extract the main text of web pages by diffing each against its nearest neighbour on the site.

Pages with similar URLs share a template. Each host's pages are sorted by path, each page is paired
with the neighbour whose path is closest, and the lines in their longest common subsequence (LCS)
are removed. The diff shuffles line hashes rather than text, and the sort is range-partitioned, so
even a very large host is distributed across tasks.

A run of recrawls or duplicates counts as one position in the sort order. A page with no suitable
adjacent partner searches outward, run by run, for the nearest page that differs.

Diffing alone would keep ads that vary between pages and remove paragraphs that two articles happen
to share, so explicit markup takes precedence in both cases.
"""

import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gaugeline.llm.batches import Columns, rows_to_columns, map_batches, values
from gaugeline.llm.corpus import hint_shuffle_hash, deduplicate_by_key, sanitize_text
from gaugeline.llm.html_lines import extract_lines
from gaugeline.llm.scratch import materialize_for_application, scratch_space
from gaugeline.operators.relational import union_all, with_offsets
from gaugeline.workspace import materialize

# A neighbour is a duplicate if it has this fraction of a page's text, including its longest line.
DUPLICATE_THRESHOLD = 0.9

_URL_PATTERN = re.compile(
    r"\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_OUTLINE_COLUMNS = ["page_id", "path", "hashes", "lengths"]
_DIFF_SCHEMA = "page_id bigint, partner_id bigint, shared array<boolean>"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's main text, removing menus, ads and other site boilerplate.

    A page is never paired with its own duplicate, which would remove all of its text. A page with
    no partner (e.g. a null URL or the only page on its host) is filtered by markup alone. Ties
    between neighbours go to the earlier one. Null HTML produces empty text, and pages are never
    truncated. Rows with a null id are dropped, duplicate rows count once, extra columns are
    ignored, and empty input returns no rows.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.

    Returns:
        One row per page with ``page_id``; ``url``; ``text``, its blocks separated by blank lines;
        ``n_chars``; and ``partner_id``, the page it was diffed against, or null.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html"),
    )
    pages = deduplicate_by_key(pages, "page_id", "html")
    with scratch_space(pages.sparkSession):
        outlines = map_batches(
            pages,
            _build_outlines,
            "page_id bigint, host string, path string, hashes binary, lengths binary",
        )
        ranked = with_offsets(
            outlines.filter("host != ''"), ["host"], ["path", "page_id"]
        )
        # Replicate each page to its own offset within the host and to both adjacent offsets.
        replicated = ranked.select("*", F.explode(F.lit([-1, 0, 1])).alias("side"))
        page = F.struct("side", *_OUTLINE_COLUMNS)
        windows = replicated.groupBy("host", F.col("offset") - F.col("side")).agg(
            F.collect_list(page).alias("pages")
        )
        schema = f"{_DIFF_SCHEMA}, unpaired boolean, ends_run boolean"
        neighbour_diffs = materialize(
            map_batches(windows.select("pages"), _diff_neighbours, schema)
        )
        paired = neighbour_diffs.filter("partner_id IS NOT NULL").drop(
            "unpaired", "ends_run"
        )
        diffs = materialize_for_application(
            union_all([paired, *_diff_distant_pages(ranked, neighbour_diffs)])
        )
    lines = map_batches(
        pages,
        _extract_candidate_lines,
        "page_id bigint, url string, texts array<string>, prose array<boolean>",
    )
    content_lines_expr = (
        "filter(texts, (text, at) -> prose[at] OR NOT nvl(shared[at], false))"
    )
    return (
        lines.join(hint_shuffle_hash(diffs), "page_id", "left")
        .withColumn("text", F.array_join(F.expr(content_lines_expr), "\n\n"))
        .selectExpr(
            "page_id", "url", "text", "bigint(length(text)) AS n_chars", "partner_id"
        )
    )


def _diff_distant_pages(
    ranked: DataFrame, neighbour_diffs: DataFrame
) -> Iterator[DataFrame]:
    """Yield diffs for pages that have no suitable adjacent partner.

    Each is compared with the pages at run boundaries, doubling the search radius until a partner is
    found or the host is exhausted. Run interiors are skipped, so long runs add no iterations.
    """
    if neighbour_diffs.filter("unpaired").isEmpty():
        return
    page_flags = neighbour_diffs.filter("unpaired OR ends_run").select(
        "page_id", "unpaired", "ends_run"
    )
    pages = ranked.select(
        "host", "path", "page_id", F.struct(*_OUTLINE_COLUMNS).alias("page")
    )
    pages = pages.join(hint_shuffle_hash(page_flags), "page_id")
    pages = materialize(
        with_offsets(
            pages, ["host"], ["path", "page_id"], F.col("ends_run").cast("int")
        )
    )
    run_boundaries = pages.filter("ends_run").selectExpr(
        "host", "offset AS target", "page AS other"
    )
    unpaired = pages.filter("unpaired")
    min_step = 1
    max_step = 2
    while not unpaired.isEmpty():
        steps = F.expr(
            f"explode(concat(sequence({-max_step}, {-min_step}), sequence({min_step}, {max_step})))"
        )
        pairs = (
            unpaired.withColumn("step", steps)
            .withColumn(
                "target", F.expr("offset + step - int(step > 0 AND NOT ends_run)")
            )
            .join(hint_shuffle_hash(run_boundaries), ["host", "target"])
            .select("page", "other", "step")
        )
        candidates = map_batches(
            pairs, _diff_pairs, f"{_DIFF_SCHEMA}, distance array<int>"
        )
        nearest = F.min_by(F.struct("partner_id", "shared"), "distance").alias(
            "nearest"
        )
        paired = materialize(
            candidates.groupBy("page_id").agg(nearest).select("page_id", "nearest.*")
        )
        yield paired
        retryable = unpaired.filter(F.col("group_weight") > max_step)
        unpaired = materialize(
            retryable.join(hint_shuffle_hash(paired), "page_id", "anti")
        )
        min_step, max_step = max_step + 1, 2 * max_step


def find_shared_lines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the lines in ``left`` that belong to an LCS with ``right``."""
    common_lines = set(left.tolist()) & set(right.tolist())
    left_indices = np.flatnonzero([line in common_lines for line in left.tolist()])
    right_filtered = right[
        np.flatnonzero([line in common_lines for line in right.tolist()])
    ]
    shared = np.zeros(len(left), bool)
    shared[left_indices[_lcs_indices(left[left_indices], right_filtered)]] = True
    return shared


def _lcs_indices(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices of an LCS in ``left``, using Hirschberg's linear-space algorithm."""
    if np.array_equal(left, right):
        return list(range(len(left)))
    if len(left) <= 1 or not len(right):
        return [i for i, line in enumerate(left) if line in right]
    mid = len(left) // 2
    suffix_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = np.argmax(_lcs_lengths(left[:mid], right) + suffix_lengths)
    suffix_indices = _lcs_indices(left[mid:], right[split:])
    return _lcs_indices(left[:mid], right[:split]) + [mid + i for i in suffix_indices]


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for line in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == line)))
    return row


def _build_outlines(batch: pa.RecordBatch) -> Columns:
    rows = []
    for url, html in zip(values(batch["url"]), values(batch["html"]), strict=True):
        host, path = _URL_PATTERN.match(url or "").groups()
        texts = [line.text for line in extract_lines(html)]
        hashes = np.array(
            [xxh3_64_intdigest(text.encode()) for text in texts], np.uint64
        )
        lengths = np.array([len(text) for text in texts], np.int32)
        rows.append((host.lower(), path, hashes.tobytes(), lengths.tobytes()))
    return [batch["page_id"], *rows_to_columns(rows)]


def _diff_neighbours(batch: pa.RecordBatch) -> Columns:
    rows = []
    for window in batch["pages"].to_pylist():
        by_side = {page["side"]: page for page in window}
        page = by_side.pop(0, None)
        if page is None:
            continue
        needs_partner = bool(page["hashes"] and by_side)
        partner_id = None
        shared = None
        if needs_partner:
            for side in sorted(
                by_side, key=lambda side: _distance_key(page, by_side[side], side)
            ):
                if shared := _find_template_lines(page, by_side[side]):
                    needs_partner = False
                    partner_id = by_side[side]["page_id"]
                    break
        ends_run = partner_id is not None or not _is_inside_duplicate_run(
            page, list(by_side.values())
        )
        rows.append((page["page_id"], partner_id, shared, needs_partner, ends_run))
    return rows_to_columns(rows)


def _diff_pairs(batch: pa.RecordBatch) -> Columns:
    rows = []
    for page, other, step in zip(*batch.to_pydict().values(), strict=True):
        if shared := _find_template_lines(page, other):
            rows.append(
                (
                    page["page_id"],
                    other["page_id"],
                    shared,
                    _distance_key(page, other, step),
                )
            )
    return rows_to_columns(rows)


def _distance_key(page: dict, other: dict, step: int) -> list[int]:
    """Return a sort key: longest common path prefix, then nearest position, then earlier page."""
    return [-len(commonprefix([page["path"], other["path"]])), abs(step), step]


def _find_template_lines(page: dict, other: dict) -> list[bool] | None:
    """Return a mask of lines shared with ``other``, or ``None`` for a recrawl or duplicate."""
    return (
        None
        if other["path"] == page["path"]
        else _shared_lines_unless_duplicate(page, other)
    )


def _shared_lines_unless_duplicate(page: dict, other: dict) -> list[bool] | None:
    if page["hashes"] == other["hashes"] or not page["hashes"]:
        return None
    shared = find_shared_lines(
        *(np.frombuffer(outline["hashes"], np.uint64) for outline in (page, other))
    )
    lengths = np.frombuffer(page["lengths"], np.int32)
    is_duplicate = (
        shared[lengths.argmax()]
        and lengths[shared].sum() >= DUPLICATE_THRESHOLD * lengths.sum()
    )
    return None if is_duplicate else shared.tolist()


def _is_inside_duplicate_run(page: dict, neighbours: list[dict]) -> bool:
    """Return whether the page is between two recrawls of its path or two mutual duplicates."""
    return len(neighbours) == 2 and (
        all(other["path"] == page["path"] for other in neighbours)
        or not any(
            _shared_lines_unless_duplicate(page, other)
            or _shared_lines_unless_duplicate(other, page)
            for other in neighbours
        )
    )


def _extract_candidate_lines(batch: pa.RecordBatch) -> Columns:
    """Extract each page's lines, replacing boilerplate with null to avoid shuffling it."""
    pages = [extract_lines(html) for html in values(batch["html"])]
    texts = [
        [None if line.furniture else line.text for line in lines] for lines in pages
    ]
    prose = [[line.prose for line in lines] for lines in pages]
    return [batch["page_id"], batch["url"], texts, prose]
