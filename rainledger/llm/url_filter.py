"""Classify URLs with manual rules, falling back to path templates learned from the rule verdicts.

Each host's paths form a tree. Variable segments become wildcards: numbers and IDs by pattern, and
other segments by low frequency at their depth. Sibling branches with statistically indistinguishable
block rates are merged to pool their counts. A template is blocked if the smoothed block rate of its
labelled pages is high.

Pages are first aggregated by normalised path (``shape``). Every later join is a lookup against a
materialised aggregate, so a skewed host, parent node or template can be split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm import text
from rainledger.operators.lookups import lookup_join
from rainledger.sources.storage import materialise

ALLOW, BLOCK = "allow", "block"
# Matches hashes and UUIDs: eight or more hex digits and dashes, with both a digit and a letter.
ID_SEGMENT_PATTERN = (
    r"(?i)(?<=/)(?=[a-f-]*+[0-9])(?=[0-9-]*+[a-f])[0-9a-f-]{8,}+(?![^/.])"
)
SHAPE_KEY_COLUMNS = ["host", "shape"]
PARENT_KEY_COLUMNS = ["host", "parent"]
COUNT_COLUMNS = ["pages", "labelled", "blocked"]


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The host and path prefix, e.g. ``example.org/news/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for learning and blocking path templates.

    A segment stays literal if it occurs in at least ``min_pages`` pages. Siblings merge if their
    block rate is within ``max_deviation`` standard errors of the pooled rate. Purity is the block
    rate smoothed with ``prior_pages`` pseudo-counts, half of them blocked. A template is blocked if
    its purity is at least ``min_purity``.
    """

    min_pages: int = 3
    max_deviation: float = 1.96
    prior_pages: float = 4.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_unwanted: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    The longest matching rule applies, and block rules win ties. Unmatched pages get their
    template's verdict. Templates are learned from the rule verdicts and, where no rule matches,
    from the boolean ``is_unwanted``, which is null for unlabelled pages.

    A null URL, or one without ``://``, has an empty host and path. A template without labels has
    purity 0.5. Duplicate rows are counted separately and produce identical output rows.
    """
    label = F.lit(None).cast("boolean") if is_unwanted is None else is_unwanted
    url_parts = text.url_host("url").alias("host"), text.url_path("url").alias("path")
    urls = pages.select("page_id", *url_parts, label.alias("label"))
    urls = materialise(
        urls.withColumns(
            {"ruled": _first_matching_rule(rules), "shape": _normalise_path("path")}
        )
    )

    is_blocked = F.coalesce(F.col("ruled.verdict") == BLOCK, F.col("label"))
    shape_counts = urls.groupBy(*SHAPE_KEY_COLUMNS).agg(
        F.count("*").alias("pages"),
        F.count(is_blocked).alias("labelled"),
        F.count_if(is_blocked).alias("blocked"),
    )
    templates = materialise(learn_templates(materialise(shape_counts), settings))
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return lookup_join(urls, templates, SHAPE_KEY_COLUMNS).select(
        "page_id",
        "host",
        "path",
        "ruled.rule",
        F.coalesce("ruled.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def learn_templates(
    shape_counts: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a ``template`` and ``purity`` for each ``host`` and ``shape`` from the page counts."""
    branches = materialise(_wildcard_rare_segments(shape_counts, settings.min_pages))
    merged = materialise(_merge_siblings(branches, settings.max_deviation))
    templates = merged.withColumn("template", F.array_join("branch", "/"))
    prior = settings.prior_pages
    purity = F.try_divide(F.sum("blocked") + prior / 2, F.sum("labelled") + prior)
    purities = materialise(
        templates.groupBy("host", "template").agg(purity.alias("purity"))
    )
    return lookup_join(templates, purities, ["host", "template"]).select(
        *SHAPE_KEY_COLUMNS, "template", "purity"
    )


def _first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the highest-priority ``rule`` and ``verdict`` for a row's host and path, or null."""
    host, path = F.col("host"), F.col("path")
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(is_match, result)
    return case_expr


def _normalise_path(path_col: str) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path_col, ID_SEGMENT_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _explode_branches(branches: DataFrame) -> DataFrame:
    return branches.select("*", F.posexplode("branch").alias("depth", "segment"))


def _rebuild_branches(nodes: DataFrame, segment: Column) -> DataFrame:
    """Rebuild each shape's ``branch`` array by collecting ``segment`` in depth order."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("depth", segment.alias("segment")))
    )
    return nodes.groupBy(*SHAPE_KEY_COLUMNS, *COUNT_COLUMNS).agg(
        sorted_segments["segment"].alias("branch")
    )


def _wildcard_rare_segments(shape_counts: DataFrame, min_pages: int) -> DataFrame:
    """Replace non-empty segments with ``*`` if below ``min_pages`` for their host and depth."""
    segment_keys = ["host", "depth", "segment"]
    nodes = _explode_branches(shape_counts.withColumn("branch", F.split("shape", "/")))
    support = nodes.groupBy(*segment_keys).agg(F.sum("pages").alias("support"))
    frequent_segments = materialise(support.filter(F.col("support") >= min_pages))
    is_literal = F.col("support").isNotNull() | (F.col("segment") == "")
    segment = F.when(is_literal, F.col("segment")).otherwise("*")
    return _rebuild_branches(
        lookup_join(nodes, frequent_segments, segment_keys, "left"), segment
    )


def _merge_siblings(branches: DataFrame, max_deviation: float) -> DataFrame:
    """Merge sibling segments with similar block rates into ``{good}`` or ``{bad}``."""
    nodes = _explode_branches(branches).withColumn(
        "parent", F.xxhash64(F.slice("branch", 1, F.col("depth")))
    )
    sum_exprs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    children = materialise(
        nodes.groupBy(*PARENT_KEY_COLUMNS, "segment").agg(*sum_exprs)
    )

    # Split each parent's children into a mostly blocked group and a mostly allowed group.
    labelled = F.col("labelled")
    blocked = F.col("blocked")
    is_mostly_blocked = blocked * 2 > labelled
    is_mostly_allowed = (labelled > 0) & ~is_mostly_blocked
    sibling_groups = children.groupBy(*PARENT_KEY_COLUMNS).agg(
        _aggregate_sibling_group("bad", is_mostly_blocked),
        _aggregate_sibling_group("good", is_mostly_allowed),
    )
    # An unlabelled child is assigned a group only if all labelled siblings are in that group.
    group = F.when(is_mostly_blocked | (F.col("good.members") == 0), F.col("bad"))
    group = group.when(is_mostly_allowed | (F.col("bad.members") == 0), F.col("good"))
    pooled_rate = group["share"]
    deviation = F.abs(blocked - labelled * pooled_rate)
    is_similar = deviation <= max_deviation * F.sqrt(
        labelled * pooled_rate * (1 - pooled_rate)
    )
    merged_segments = (
        lookup_join(children, materialise(sibling_groups), PARENT_KEY_COLUMNS)
        .filter((group["members"] >= 2) & is_similar)
        .select(*PARENT_KEY_COLUMNS, "segment", group["name"].alias("merged"))
    )
    mapped_nodes = lookup_join(
        nodes, materialise(merged_segments), [*PARENT_KEY_COLUMNS, "segment"], "left"
    )
    return _rebuild_branches(mapped_nodes, F.coalesce("merged", "segment"))


def _aggregate_sibling_group(name: str, is_member: Column) -> Column:
    blocked, labelled = (
        F.sum(F.when(is_member, F.col(column))) for column in ("blocked", "labelled")
    )
    return F.struct(
        F.lit("{" + name + "}").alias("name"),
        F.count_if(is_member).alias("members"),
        F.try_divide(blocked, labelled).alias("share"),
    ).alias(name)
