"""Main text extraction from web pages using per-host wrapper induction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    explode,
    isnull,
    least,
    lit,
    lower,
    nullif,
    nvl,
    pmod,
    regexp_extract,
    sequence,
    struct,
    when,
    xxhash64,
)

from duebook.llm.dom import layout_signature, parse_html
from duebook.llm.wrapper import MIN_PAGES_FOR_TEMPLATE_LINE, PageWrapper
from duebook.operators.skew import skew_join
from duebook.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_PAGE_SCHEMA = "page_id long, url string"


def _extract_host(url: Column) -> Column:
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _add_layout_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _collapse_duplicate_rows(batches):
        signatures = (layout_signature(html.as_py()) for html in batch["html"])
        yield batch.append_column("layout", pa.array(signatures, pa.int64()))


def _assign_layout_families(pages_df: DataFrame, pages_per_wrapper: int) -> DataFrame:
    """Assign each layout of a large host to a ``family``.

    ``groups`` is the family's number of groups, and ``spread`` is how many of them the layout uses.
    Each layout is its own family unless it has too few distinct pages to detect template lines.
    Such rare layouts join the host's most common layout to learn from its pages, and use as few of
    its groups as possible.
    """
    layouts = pages_df.filter("host IS NOT NULL").groupBy("host", "layout")
    distinct_pages = count_distinct(xxhash64("html")).alias("different")
    layouts = materialize(
        layouts.agg(F.sum("repeats").alias("pages"), distinct_pages), "layouts"
    )
    is_rare = col("different") < MIN_PAGES_FOR_TEMPLATE_LINE
    hosts = layouts.groupBy("host").agg(
        F.max(struct("different", "pages", "layout")).alias("commonest"),
        F.sum("pages").alias("host_pages"),
        F.sum(when(is_rare, col("pages")).otherwise(0)).alias("rare_pages"),
    )
    most_common = col("commonest")
    pages = col("pages")
    merged_pages = least(most_common.pages + col("rare_pages"), "host_pages")
    family = when(is_rare, most_common.layout).otherwise(col("layout"))
    family_pages = when(family == most_common.layout, merged_pages).otherwise(pages)
    large_hosts = hosts.filter(col("host_pages") > pages_per_wrapper)
    return skew_join(layouts, large_hosts, ["host"]).select(
        "host",
        "layout",
        family.alias("family"),
        ceil(family_pages / pages_per_wrapper).alias("groups"),
        ceil(when(is_rare, pages).otherwise(family_pages) / pages_per_wrapper).alias(
            "spread"
        ),
    )


def _collapse_duplicate_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and count rows per batch, since identical rows would hash to one shuffle group."""
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        row_counts = grouped.aggregate([([], "count_all")])
        yield from row_counts.rename_columns({"count_all": "repeats"}).to_batches()


def _extract(pages: pa.Table) -> pa.Table:
    pages = pages.sort_by("html")
    trees = {html: parse_html(html) for html in pages["html"].unique().to_pylist()}
    wrapper = PageWrapper(list(trees.values()))
    texts = {html: wrapper.main_text(tree) for html, tree in trees.items()}
    text_column = pa.array(
        [texts[html] for html in pages["html"].to_pylist()], pa.string()
    )
    return pages.select(["page_id", "url", "repeats"]).append_column(
        "text", text_column
    )


def extract_main_text(pages: DataFrame, pages_per_wrapper: int = 64) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` for each row, with one paragraph per block.

    Pages from a large host are partitioned by layout, then salted by hash into groups of roughly
    ``pages_per_wrapper`` or fewer. Each group induces a wrapper from all its pages. This spreads
    the host across the cluster while colocating pages that share a layout, even an uncommon one.
    The full HTML is parsed once and shuffled once, or twice if the layouts cannot be broadcast.

    Null or empty HTML produces empty text. Malformed HTML and pages of any length, depth or width
    follow the same rules and are not truncated. A page with no host, or the only page on its host,
    has no detectable template, so extraction relies on its markup and text distribution. IDs may be
    null or duplicated, and duplicate rows get the same text. Empty input returns no rows. Other
    columns are ignored.
    """
    url, html = (col(name).cast("string") for name in ("url", "html"))
    pages_df = pages.select(
        col("page_id").cast("long"), url, nvl(html, lit("")).alias("html")
    )
    pages_df = pages_df.withColumn("host", _extract_host(url))
    schema = f"{_PAGE_SCHEMA}, html string, host string, repeats long, layout long"
    pages_df = pages_df.mapInArrow(_add_layout_signatures, schema)
    families = materialize(
        _assign_layout_families(pages_df, pages_per_wrapper), "families"
    )
    row_hash = xxhash64("page_id", "url", "html")
    salt = pmod(pmod("layout", "groups") + pmod(row_hash, "spread"), "groups")
    group = when(isnull("host"), row_hash).otherwise(salt)
    return (
        skew_join(pages_df, families, ["host", "layout"], "left")
        .select(
            "host", "family", group.alias("group"), "page_id", "url", "html", "repeats"
        )
        .groupBy("host", "family", "group")
        .applyInArrow(_extract, f"{_PAGE_SCHEMA}, repeats long, text string")
        .select("page_id", "url", "text", explode(sequence(lit(1), "repeats")))
        .select("page_id", "url", "text")
    )
