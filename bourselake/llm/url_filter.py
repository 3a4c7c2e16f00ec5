"""URL classification by explicit rules, falling back to per-host path templates.

Spark replaces variable path segments with wildcards and counts labels for each resulting pattern. A host's
patterns form its template tree. Large trees are merged in Spark, level by level, until each subtree fits in a task.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.llm.corpus import pack_row, unpack_row
from bourselake.llm.path_tree import TreeSettings, group_siblings, infer_templates
from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Hexadecimal ids and UUIDs: eight or more characters, including at least one digit and one letter.
_OPAQUE_ID = r"(?i)^(?=.*[0-9])(?=.*[a-f])[0-9a-f-]{8,}\z"
# Key of a merged node. `branch` is the path to the node through the first member of each sibling group.
_SUBTREE_KEYS = ["host", "branch"]
_MEMBER_COLUMNS = [*_SUBTREE_KEYS, "name", "first", "title"]


class Rule(NamedTuple):
    """An allow or block `verdict` for paths that start with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `template` and `purity` to each row of `pages`, based on its `url`.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, the URL is blocked
    when its template's purity (the smoothed rate of bad labels) reaches the threshold. The boolean column `bad`
    supplies labels; where it is null or omitted, the matching rule's verdict is used and other rows are unlabelled.

    The host follows the first `://`, with A-Z lower-cased, and the path ends before `?` or `#`. Both are empty
    for a null URL or one without `://`. Duplicate rows are all counted. Hosts without labels are allowed.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    label = F.lit(None).cast("boolean") if bad is None else bad
    parsed = pages.select(
        pack_row(pages), host.alias("host"), path.alias("path"), label.alias("bad")
    )
    urls = parsed.withColumns(
        {
            "fit": _match_longest_rule(rules),
            "spelling": _normalise_segments(F.col("path")),
        }
    )

    label = F.coalesce("bad", F.col("fit.verdict") == "block")
    counts = [
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    ]
    patterns = _mask_rare_segments(
        materialize(urls.groupBy("host", "spelling").agg(*counts)), settings
    )
    leaves = _build_templates(patterns, settings)
    templates = lookup_join(
        patterns.select("host", "spelling", "segments"), leaves, ["host", "segments"]
    )

    inferred_verdict = F.when(F.col("purity") >= settings.reject_at, "block").otherwise(
        "allow"
    )
    return unpack_row(
        lookup_join(urls, templates, ["host", "spelling"]),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.concat("fit.host", "fit.path"),
        verdict=F.coalesce("fit.verdict", inferred_verdict),
        template=F.col("template"),
        purity=F.col("purity"),
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is either allow or block")
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in longest_first])

    def matches_url(rule: Column) -> Column:
        dotted_host, dotted_rule = (
            F.concat(F.lit("."), host) for host in (F.col("host"), rule["host"])
        )
        return dotted_host.endswith(dotted_rule) & F.col("path").startswith(
            rule["path"]
        )

    return F.get(
        F.filter(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )


def _normalise_segments(path: Column) -> Column:
    """Split a path into segments, replacing opaque ids and numbers with wildcards."""

    def normalise(segment: Column) -> Column:
        return F.when(segment.rlike(_OPAQUE_ID), "{id}").otherwise(
            F.regexp_replace(segment, "[0-9]+", "{n}")
        )

    return F.transform(F.array_remove(F.split(path, "/"), ""), normalise)


def _mask_rare_segments(path_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add `segments`: the normalised path with `*` for segments below the minimum support at their host and depth."""
    paths = path_counts.withColumn("path_id", F.md5(F.array_join("spelling", "/")))
    segments = paths.select(
        "host", "path_id", "urls", F.posexplode("spelling").alias("depth", "segment")
    )
    support = segments.groupBy("host", "depth", "segment").agg(
        F.sum("urls").alias("support")
    )
    frequent = support.filter(F.col("support") >= settings.min_support).select(
        "host", "depth", "segment"
    )
    literal_segments = lookup_join(segments, frequent, frequent.columns, "left_semi")
    literal_depths = literal_segments.groupBy("host", "path_id").agg(
        F.collect_list("depth").alias("depths")
    )

    def mask_if_rare(segment: Column, depth: Column) -> Column:
        return F.when(F.array_contains("depths", depth), segment).otherwise("*")

    joined = paths.join(literal_depths, ["host", "path_id"], "left")
    return materialize(
        joined.withColumn("segments", F.transform("spelling", mask_if_rare)).drop(
            "path_id", "depths"
        )
    )


def _build_templates(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the `template` and `purity` for each distinct (`host`, `segments`) pair."""

    def infer_batch(
        subtrees: pa.Array, prefixes: pa.Array, totals: pa.Array
    ) -> pa.Array:
        result_type = pa.list_(
            pa.struct({"template": pa.string(), "purity": pa.float64()})
        )
        trees = zip(subtrees, prefixes.to_pylist(), totals.to_pylist())
        return pa.array(
            [
                infer_templates(tree.as_py(), settings, prefix, total)
                for tree, prefix, total in trees
            ],
            result_type,
        )

    partitioned = _partition_into_subtrees(
        _sum_label_counts(patterns, "host", "segments"), settings
    )
    leaves = _sum_label_counts(partitioned, *_SUBTREE_KEYS, "prefix", "rest")
    leaf = F.struct(F.col("rest").alias("segments"), "labelled", "bad")
    subtrees = leaves.groupBy(*_SUBTREE_KEYS, "prefix").agg(
        F.collect_list(leaf).alias("leaves")
    )
    host_totals = _sum_label_counts(patterns, "host").select(
        "host", F.struct("labelled", "bad").alias("totals")
    )
    infer_udf = F.arrow_udf(
        infer_batch, "array<struct<template: string, purity: double>>"
    )
    template_columns = {
        "rest": F.col("leaves.segments"),
        "judged": infer_udf("leaves", "prefix", "totals"),
    }
    trees = lookup_join(subtrees, host_totals, ["host"]).withColumns(template_columns)
    templates = trees.select(*_SUBTREE_KEYS, F.inline(F.arrays_zip("rest", "judged")))
    return lookup_join(partitioned, templates, [*_SUBTREE_KEYS, "rest"]).select(
        "host", "segments", "judged.*"
    )


def _sum_label_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _partition_into_subtrees(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign each leaf to a task-sized subtree, adding its `branch`, template `prefix` and remaining path `rest`."""
    pending = materialize(
        leaves.withColumns(
            {"branch": F.lit(""), "prefix": F.lit(""), "rest": F.col("segments")}
        )
    )
    assigned = []
    while True:
        sizes = pending.groupBy(*_SUBTREE_KEYS).agg(
            F.count_distinct("rest").alias("shapes")
        )
        oversized = sizes.filter(F.col("shapes") > settings.task_shapes)
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, pending)
        flagged = materialize(lookup_join(pending, oversized, _SUBTREE_KEYS))
        needs_split = F.isnotnull("shapes") & (F.size("rest") > 0)
        assigned.append(flagged.filter(~needs_split).drop("shapes"))
        pending = materialize(
            _split_subtrees(flagged.filter(needs_split), settings.merge_z).select(
                pending.columns
            )
        )


def _split_subtrees(leaves: DataFrame, z: float) -> DataFrame:
    """Merge the children of each subtree's root and reassign the leaves to the resulting subtrees."""
    children = leaves.withColumns(
        {"name": F.get("rest", 0), "rest": F.slice("rest", 2, F.size("rest"))}
    )
    counts = (
        _compute_sibling_label_counts(children)
        .repartition(*_SUBTREE_KEYS)
        .sortWithinPartitions(*_SUBTREE_KEYS, "share", "name")
    )
    schema = ", ".join(f"{name} string" for name in _MEMBER_COLUMNS)
    members = materialize(counts.mapInArrow(partial(_merge_siblings, z), schema))
    titles = members.filter("name = first").drop("name")
    grouped = lookup_join(
        lookup_join(children, members.drop("title"), [*_SUBTREE_KEYS, "name"]),
        titles,
        [*_SUBTREE_KEYS, "first"],
    )
    branch = F.concat_ws("/", "branch", F.coalesce("first", "name"))
    return grouped.withColumns(
        {
            "branch": branch,
            "prefix": F.concat_ws("/", "prefix", F.coalesce("title", "name")),
        }
    )


def _compute_sibling_label_counts(leaves: DataFrame) -> DataFrame:
    """Compute each labelled sibling's bad rate (`share`) and label counts, overall and per subpath where rates differ.

    A subpath (`place`) matches by path prefix, or exactly if it has a trailing slash. The z-test cannot
    separate siblings on a subpath where all that contain it have the same bad rate.
    """
    segments = F.concat(F.array(F.lit("")), "rest", F.array(F.lit("")))
    subpaths = F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth + 1), "/")
    )
    exploded = leaves.filter("labelled > 0").withColumn("place", F.explode(subpaths))
    counts = materialize(_sum_label_counts(exploded, *_SUBTREE_KEYS, "name", "place"))
    bad_rate = F.col("bad") / F.col("labelled")
    compared = counts.groupBy(*_SUBTREE_KEYS, "place").agg(
        (F.min(bad_rate) < F.max(bad_rate)).alias("unequal")
    )
    informative = compared.filter("unequal OR place = ''").drop("unequal")
    bad_rates = counts.filter("place = ''").select(
        *_SUBTREE_KEYS, "name", bad_rate.alias("share")
    )
    return lookup_join(
        lookup_join(counts, informative, informative.columns, "left_semi"),
        bad_rates,
        [*_SUBTREE_KEYS, "name"],
    )


def _merge_siblings(
    z: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = (row for batch in batches for row in batch.to_pylist())
    members = (
        dict(zip(_SUBTREE_KEYS, subtree_key), **member)
        for subtree_key, rows in groupby(counts, itemgetter(*_SUBTREE_KEYS))
        for member in group_siblings(groupby(rows, itemgetter("name")), z)
    )
    while chunk := list(islice(members, 10_000)):
        yield pa.RecordBatch.from_pylist(
            chunk, pa.schema(dict.fromkeys(_MEMBER_COLUMNS, pa.string()))
        )
