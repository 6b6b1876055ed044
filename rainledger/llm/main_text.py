"""Extracts the main text of web pages by removing each site's template.

Every subtree of every page is hashed, and Spark counts how many of a host's pages contain each
hash. Frequent subtrees form the host's template and are removed regardless of tag or class name.
Hashes are also counted per section and per layout, since these may have their own templates.
Boilerplate that varies between pages, such as reader comments, cannot be detected by frequency; it
is removed afterwards if the markup identifies it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm import batches, frames, html_tree, text
from rainledger.llm.html_tree import Node
from rainledger.llm.page_layout import Layout, detect_layout, fingerprint_layout
from rainledger.operators.lookups import lookup_join
from rainledger.sources.storage import materialise

# Shorter body subtrees, such as headings or table cells, are ignored because they repeat by chance.
MIN_BODY_CHARS = 20
ZONES = ("body", "frame")
SUBTREES_SCHEMA = "body array<long>, frame array<long>, layout string"
SUBTREES_ARROW_TYPE = pa.struct(
    dict.fromkeys(ZONES, pa.list_(pa.int64())) | {"layout": pa.string()}
)
EXTRACTION_SCHEMA = "text string, template_chars long"
EXTRACTION_ARROW_TYPE = pa.struct({"text": pa.string(), "template_chars": pa.int64()})


@dataclass(frozen=True)
class TemplateThresholds:
    """Page frequency thresholds for classifying a subtree as part of a template.

    A subtree must occur on at least ``min_pages`` pages and on a minimum share of pages. The share
    is low for the frame around the body, where menus and adverts rotate, and high for the body,
    where articles may quote each other. A subtree is removed if it meets the thresholds in any of
    the page's groups: its host, each directory in its path, or the host's pages of the same layout.
    """

    min_pages: int = 5
    frame_share: float = 0.02
    body_share: float = 0.8


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and removed ``template_chars`` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A body that is mostly template is treated as a duplicated article and kept whole.

    Null or empty ``html`` yields empty text. Pages without a host have no template. Duplicate pages
    are counted once, and duplicate rows are preserved and get identical results.
    """
    keyed_df = pages.select("page_id", "url", "html").withColumns(
        {"host": text.url_host("url"), "page": F.xxhash64("url", "html")}
    )
    joined_df = keyed_df
    for key, templates_df in zip(
        ("host", "page"), _detect_templates(keyed_df, thresholds)
    ):
        n_hashes = (
            templates_df.agg(F.sum(F.size("body") + F.size("frame"))).first()[0] or 0
        )
        templates_df = templates_df.withColumnsRenamed(
            {zone: f"{key}_{zone}" for zone in ZONES}
        )
        if frames.can_broadcast(pages.sparkSession, n_hashes):
            joined_df = joined_df.join(F.broadcast(templates_df), key, "left")
        else:
            joined_df = lookup_join(joined_df, templates_df, key, "left")
    extract_udf = batches.chunked_udf(_extract_texts, EXTRACTION_SCHEMA)
    hash_cols = "host_body", "host_frame", "page_body", "page_frame"
    result = extract_udf(
        batches.to_valid_utf8("html"), batches.to_valid_utf8("host"), *hash_cols
    )
    return joined_df.select("page_id", "url", result.alias("found")).select(
        "page_id", "url", "found.*"
    )


def _detect_templates(
    keyed_df: DataFrame, thresholds: TemplateThresholds
) -> tuple[DataFrame, DataFrame]:
    """Return the ``body`` and ``frame`` template hashes per ``host`` and per ``page``.

    Page rows hold only the extra hashes from their own sections and layout, so row size does not
    grow with a host's number of sections or layouts.
    """
    zones_df = _zone_hashes_by_group(keyed_df)
    # Append a null sentinel to each array; its count is the number of pages in the group.
    hash_col = F.explode(F.array_append("hashes", F.lit(None))).alias("hash")
    group_keys = ["host", "group", "zone"]
    occurrences_df = zones_df.drop("page").distinct().select(*group_keys, hash_col)
    counts_df = occurrences_df.groupBy(*group_keys, "hash").count()
    counts_df = materialise(counts_df.filter(F.col("count") >= thresholds.min_pages))

    totals_df = (
        counts_df.filter(F.col("hash").isNull())
        .drop("hash")
        .withColumnRenamed("count", "pages")
    )
    in_body = F.col("zone") == "body"
    min_share = F.when(in_body, thresholds.body_share).otherwise(thresholds.frame_share)
    joined_df = lookup_join(
        counts_df.filter(F.col("hash").isNotNull()), totals_df, group_keys
    )
    frequent_df = materialise(
        joined_df.filter(F.col("count") >= min_share * F.col("pages"))
    )

    is_host = F.col("group") == ""
    host_hashes_df = frequent_df.filter(is_host).select("host", "zone", "hash")
    group_hashes_df = frequent_df.filter(~is_host).select(*group_keys, "hash")
    extra_df = materialise(
        lookup_join(
            group_hashes_df, host_hashes_df, host_hashes_df.columns, "left_anti"
        )
    )
    affected_df = lookup_join(
        zones_df,
        materialise(extra_df.select(group_keys).distinct()),
        group_keys,
        "left_semi",
    )
    subtrees_df = affected_df.select(
        "page", *group_keys, F.explode("hashes").alias("hash")
    )
    page_hashes_df = lookup_join(
        subtrees_df, extra_df, [*group_keys, "hash"], "left_semi"
    )
    aggs = [
        F.collect_set(F.when(F.col("zone") == zone, F.col("hash"))).alias(zone)
        for zone in ZONES
    ]
    return (
        materialise(host_hashes_df.groupBy("host").agg(*aggs)),
        materialise(page_hashes_df.groupBy("page").agg(*aggs)),
    )


def _zone_hashes_by_group(keyed_df: DataFrame) -> DataFrame:
    """Return ``hashes`` per ``page``, ``zone`` and ``group``. The host-level group is ``""``."""
    subtrees = batches.chunked_udf(_hash_subtrees, SUBTREES_SCHEMA)(
        batches.to_valid_utf8("html")
    )
    hashed_df = keyed_df.filter(F.col("host") != "").select(
        "host", "page", text.url_path("url").alias("path"), subtrees.alias("subtrees")
    )
    depths = F.sequence(F.lit(0), F.regexp_count("path", F.lit("/")))
    segments = F.split("path", "/")
    prefixes = F.transform(
        depths, lambda depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    groups = F.array_append(F.array_distinct(prefixes), F.col("subtrees.layout"))
    zones = F.array(
        *(
            F.struct(
                F.lit(zone).alias("zone"), F.col(f"subtrees.{zone}").alias("hashes")
            )
            for zone in ZONES
        )
    )
    exploded_df = materialise(hashed_df).withColumn("group", F.explode(groups))
    # Both zones carry the body hash, so that an article is deduplicated across URLs.
    article_hash = F.xxhash64("subtrees.body").alias("article")
    return exploded_df.select("host", "group", "page", article_hash, F.inline(zones))


def _node_hashes(nodes: list[Node]) -> list[int]:
    """Return each node's digest as a signed 64-bit integer, or 0 if the node has no text."""
    return np.frombuffer(
        b"".join([node.digest or bytes(8) for node in nodes]), "<i8"
    ).tolist()


def _hash_subtrees(pages: pa.Array) -> pa.Array:
    rows = []
    for page in pages.to_pylist():
        nodes = html_tree.parse_html(page)
        body = set()
        frame = set()
        layout = detect_layout(nodes)
        for node, digest, in_body in zip(nodes, _node_hashes(nodes), layout.in_body):
            if not in_body:
                frame.add(digest)
            elif node.chars >= MIN_BODY_CHARS:
                body.add(digest)
        rows.append(
            (
                sorted(body - {0}),
                sorted(frame - {0}),
                fingerprint_layout(page, nodes, layout),
            )
        )
    return pa.array(rows, SUBTREES_ARROW_TYPE)


def _extract_texts(
    pages: pa.Array, hosts: pa.Array, body: pa.Array, frame: pa.Array, *added: pa.Array
) -> pa.Array:
    rows, host_templates = [], {}
    for i, (page, host) in enumerate(zip(pages.to_pylist(), hosts.to_pylist())):
        if host not in host_templates:
            host_hashes = body[i].values, frame[i].values
            host_templates[host] = [
                set(hashes.to_numpy().tolist() if hashes else ())
                for hashes in host_hashes
            ]
        nodes = html_tree.parse_html(page)
        page_hashes = (zone[i].as_py() for zone in added)
        template = (
            base.union(extra) if extra else base
            for base, extra in zip(host_templates[host], page_hashes)
        )
        rows.append(_strip_template(nodes, detect_layout(nodes), *template))
    return pa.array(rows, EXTRACTION_ARROW_TYPE)


def _strip_template(
    nodes: list[Node], layout: Layout, body: set[int], frame: set[int]
) -> tuple[str, int]:
    is_template = [False]
    for node, digest, in_body in zip(
        nodes[1:], _node_hashes(nodes)[1:], layout.in_body[1:]
    ):
        inherited = is_template[node.parent] and in_body == layout.in_body[node.parent]
        is_template.append(inherited or digest in (body if in_body else frame))

    blocks = [i for i, node in enumerate(nodes) if node.text]
    content = [i for i in blocks if layout.in_body[i] and not layout.is_furniture[i]]
    is_duplicate = (
        sum(nodes[i].chars if is_template[i] else -nodes[i].chars for i in content) > 0
    )
    retained = [
        i for i in blocks if not is_template[i] or (is_duplicate and layout.in_body[i])
    ]
    template_chars = nodes[0].chars - sum(nodes[i].chars for i in retained)
    return (
        "\n".join([nodes[i].text for i in retained if not layout.is_furniture[i]]),
        template_chars,
    )
