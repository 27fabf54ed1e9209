"""Extract the main text of each web page by comparing it with other pages from the same host."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.llm.articles import extract_article
from redeemcast.llm.batches import map_values
from redeemcast.llm.columns import or_empty
from redeemcast.llm.html_tree import serialize, parse_page, deserialize_page
from redeemcast.llm.wrappers import (
    TemplateNode,
    SiteTemplate,
    merge_templates,
    serialize_template,
    build_page_template,
    unpack_slots,
)
from redeemcast.operators.lookup import join_small_table
from redeemcast.session import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_SLICE_KEYS = ("host", "slice")
_WRAPPER_SCHEMA = "host long, slice long, slices long, wrapper binary"
_SLICE_BYTES = 8 * 2**20
_FAN_IN = 64


def extract_main_text(pages: DataFrame, pages_per_slice: int = 64) -> DataFrame:
    """Extract the article text from each row's `html`.

    The output columns are `page_id`, `url`, `text`, `n_chars` and `template_blocks`.

    Pages are parsed map-side, so only their block trees are shuffled, and only once. To avoid skew
    from large hosts, each host is hash-partitioned into slices of about `pages_per_slice` pages.
    The per-slice templates (wrappers) are merged into one per host and applied to all its pages.

    Extraction relies on markup alone if a page is the only one on its host, or if its URL is null
    or has no host. Null or empty HTML yields empty text. Pages are never truncated, whatever their
    length, width or depth. Duplicate rows are treated as copies, and each gets the full article.
    Ties between regions go to the first. Other columns are ignored, and empty input yields no rows.
    """
    hostname = F.lower(F.regexp_extract(or_empty("url"), _HOST_PATTERN, 1))
    page_hash = F.xxhash64("page_id", "url", "html")
    host_key = F.when(hostname == "", page_hash).otherwise(F.xxhash64(hostname))
    keyed_pages = pages.select("page_id", "url", "html", host_key.alias("host"))
    padded_bytes = F.sum(
        F.greatest(F.lit(_SLICE_BYTES // pages_per_slice), F.octet_length("html"))
    )
    slice_counts = keyed_pages.groupBy("host").agg(
        F.ceil(padded_bytes / _SLICE_BYTES).alias("slices")
    )
    large_hosts = materialize(slice_counts.filter("slices > 1"))
    slices = (
        join_small_table(keyed_pages, large_hosts, ["host"])
        .fillna({"slices": 1})
        .withColumn("slice", F.pmod(page_hash, "slices"))
        .withColumn("tree", map_values("html", _block_tree, "binary"))
        .drop("html")
        .groupBy(*_SLICE_KEYS)
    )

    wrappers = slices.applyInArrow(_induce_wrapper, _WRAPPER_SCHEMA)
    num_parts = large_hosts.agg(F.max("slices")).first()[0] or 1
    while num_parts > 1:
        num_parts = math.ceil(num_parts / _FAN_IN)
        groups = wrappers.withColumn("slice", F.expr(f"slice DIV {_FAN_IN}")).groupBy(
            *_SLICE_KEYS
        )
        wrappers = groups.applyInArrow(_merge_wrappers, _WRAPPER_SCHEMA)
    replicated_wrappers = wrappers.withColumn(
        "slice", F.expr("explode(sequence(0L, slices - 1))")
    )

    schema = f"page_id {dict(keyed_pages.dtypes)['page_id']}, url string, text string, blocks long"
    articles = slices.cogroup(replicated_wrappers.groupBy(*_SLICE_KEYS)).applyInArrow(
        _extract_articles, schema
    )
    return articles.selectExpr(
        "* EXCEPT (blocks)",
        "bigint(length(text)) AS n_chars",
        "blocks AS template_blocks",
    )


def _block_tree(html: pa.Scalar) -> bytes:
    return serialize(parse_page(html.as_py()))


def _induce_wrapper(pages: pa.Table) -> pa.Table:
    trees = sorted(pages["tree"].to_pylist())
    return _build_wrapper_row(
        pages, (build_page_template(deserialize_page(tree))[0] for tree in trees)
    )


def _merge_wrappers(parts: pa.Table) -> pa.Table:
    return _build_wrapper_row(
        parts, map(unpack_slots, sorted(parts["wrapper"].to_pylist()))
    )


def _build_wrapper_row(group: pa.Table, trees: Iterable[TemplateNode]) -> pa.Table:
    keys = group.select([*_SLICE_KEYS, "slices"]).slice(0, 1)
    return keys.append_column(
        "wrapper", pa.array([serialize_template(merge_templates(trees))])
    )


def _extract_articles(pages: pa.Table, wrappers: pa.Table) -> pa.Table:
    site_template = SiteTemplate(unpack_slots(wrappers["wrapper"][0].as_py()))
    articles = [
        extract_article(deserialize_page(tree.as_py()), site_template)
        for tree in pages["tree"]
    ]
    texts = pa.array([article.text for article in articles], pa.string())
    block_counts = pa.array(
        [article.template_blocks for article in articles], pa.int64()
    )
    page_keys = pages.select(["page_id", "url"])
    return page_keys.append_column("text", texts).append_column("blocks", block_counts)
