"""Classify URLs using manual rules and a tree of path templates learned from labelled pages.

Only built-in DataFrame functions are used, so everything runs in the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import attach, as_utf8_text, make_unique_column_name
from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# A path cannot contain "#" or "?", so these wildcards never collide with real segments.
NUMBER, ANY_SEGMENT = "#", "?"

_NODE_KEY = ["host", "template"]


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` to a ``/``, ``?`` or ``#``, ASCII-lowercased, or empty if absent."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Return the URL path without its query or fragment, or an empty string if there is no host."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class TemplateTree:
    """A per-host tree whose nodes are path templates and whose edges are path segments or wildcards.

    ``forks`` lists the splits from the root down: the ``level`` at which each node first splits and the
    segments that get their own branch there. All other segments, including unseen ones, match the wildcard.
    ``purities`` holds each template's smoothed fraction of unwanted pages; a null template holds the host's.
    """

    forks: tuple[DataFrame, ...]
    purities: DataFrame

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        is_unwanted: Column,
        *,
        url_col: str = "url",
        min_support: int = 5,
        min_contrast: float = 3.0,
        smoothing: float = 4.0,
    ) -> TemplateTree:
        """Fit the trees on all pages for which ``is_unwanted`` is not null.

        Numbers and long hexadecimal ids are replaced with wildcards first. Then, from the root down, a segment
        gets its own branch only if it has at least ``min_support`` pages and its unwanted rate is at least
        ``min_contrast`` standard errors from the sibling baseline. Other segments and their subtrees are merged.
        Each pass tests all remaining levels, so the number of passes depends on the splits, not on path depth.
        A template's rate is smoothed towards its host's with a pseudocount of ``smoothing`` pages, and a
        host's rate likewise towards the global rate.
        """
        url = as_utf8_text(url_col)
        labelled = pages.select(
            _normalize_url(url).alias("shape"), is_unwanted.cast("int").alias("label")
        )
        shapes = materialize(
            labelled.groupBy("shape")
            .agg(F.count("label").alias("n"), F.sum("label").alias("unwanted"))
            .filter("n > 0")
            .selectExpr("shape.*", "'' AS template", "0 AS depth", "n", "unwanted")
        )
        global_rate = shapes.agg(F.expr("try_divide(sum(unwanted), sum(n))")).first()[0]
        forks = []
        while not (
            splits := materialize(_find_next_splits(shapes, min_support, min_contrast))
        ).isEmpty():
            forks.append(splits)
            shapes = materialize(_apply_splits(shapes, splits))
        shapes = _complete_templates(shapes)

        def smooth_rate(prior: Column) -> Column:
            return (F.col("unwanted") + smoothing * prior) / (F.col("n") + smoothing)

        hosts = _sum_counts(shapes, "host").select(
            "host", smooth_rate(F.lit(global_rate or 0.0)).alias("prior")
        )
        templates = lookup(_sum_counts(shapes, "host", "template"), hosts, ["host"])
        purities = templates.select(
            "host", "template", smooth_rate(F.col("prior")).alias("purity")
        )
        return cls(
            tuple(forks),
            materialize(purities.union(hosts.select("host", F.lit(None), "prior"))),
        )

    def match(self, pages: DataFrame, *, url_col: str = "url") -> DataFrame:
        """Add each URL's ``template`` and ``purity``. Unseen templates get the host's purity; unseen hosts get null."""
        normalized_url = _normalize_url(as_utf8_text(url_col))
        shapes = (
            pages.select(normalized_url.alias("key"))
            .distinct()
            .selectExpr("key", "key.*", "'' AS template", "0 AS depth")
        )
        hosts = self.purities.filter("template IS NULL").selectExpr(
            "host", "purity AS prior"
        )
        matches = (
            _complete_templates(reduce(_apply_splits, self.forks, shapes))
            .join(self.purities, ["host", "template"], "left")
            .join(hosts, "host", "left")
            .selectExpr("key", "template", "coalesce(purity, prior) AS purity")
        )
        match_col = make_unique_column_name(pages, "match")
        output_cols = {
            "template": F.col(match_col).template,
            "purity": F.col(match_col).purity,
        }
        return (
            attach(pages, match_col, materialize(matches), normalized_url, F.lit(True))
            .withColumns(output_cols)
            .drop(match_col)
        )


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    *,
    url_col: str = "url",
    min_purity: float = 0.7,
) -> DataFrame:
    """Add ``template``, ``purity``, ``host``, ``path``, the matching ``rule`` if any, and the ``verdict``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL is
    blocked when its template's purity is at least ``min_purity``. A URL that is null or has no ``://`` gets an
    empty host and path. Rows are classified independently, so ids and duplicates do not affect the result.
    """
    url = as_utf8_text(url_col)
    host, path = F.col("host"), F.col("path")
    default_rule = F.lit(None).cast("string")
    default_verdict = F.when(F.col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    conditions = [
        ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        for r in sorted_rules
    ]
    output_cols = {
        "rule": F.coalesce(
            *(
                F.when(cond, r.host + r.path)
                for cond, r in zip(conditions, sorted_rules)
            ),
            default_rule,
        ),
        "verdict": F.coalesce(
            *(F.when(cond, r.verdict) for cond, r in zip(conditions, sorted_rules)),
            default_verdict,
        ),
    }
    parsed = tree.match(pages, url_col=url_col).withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    return parsed.withColumns(output_cols)


def _normalize_url(url: Column) -> Column:
    """Return a struct of the URL's host and path segments, with ids and numbers masked."""
    masked_path = F.regexp_replace(
        extract_path(url), r"\b(?=[A-Fa-f-]{0,8}[0-9])[0-9A-Fa-f-]{16,}|[0-9]+", NUMBER
    )
    parts = F.split(masked_path, "/")
    return F.struct(
        extract_host(url).alias("host"),
        F.slice(parts, 2, F.size(parts)).alias("segments"),
    )


def _sum_counts(shapes: DataFrame, *group_cols: str) -> DataFrame:
    return shapes.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), F.sum("unwanted").alias("unwanted")
    )


def _find_next_splits(
    shapes: DataFrame, min_support: int, min_contrast: float
) -> DataFrame:
    """Find the shallowest segments below each node that differ from the sibling baseline in a two-proportion test.

    The baseline is the pooled rate of the rare segments or, if they lack support, the median rate of the others.
    """
    sibling_key = [*_NODE_KEY, "level"]
    segments = shapes.selectExpr(
        "* EXCEPT (segments)", "posexplode(segments) AS (level, segment)"
    )
    siblings = _sum_counts(segments.filter("level >= depth"), *sibling_key, "segment")
    siblings = siblings.withColumn("is_rare", F.col("n") < min_support)
    rare_n, rare_unwanted = (
        F.sum(F.when(F.col("is_rare"), F.col(name))) for name in ("n", "unwanted")
    )
    median = F.expr("percentile_approx(unwanted / n, 0.5) FILTER (WHERE NOT is_rare)")
    sibling_stats = siblings.groupBy(*sibling_key).agg(
        F.when(rare_n >= min_support, rare_unwanted / rare_n)
        .otherwise(median)
        .alias("usual"),
        F.expr("sum(unwanted) / sum(n) AS pooled"),
        F.expr("sum(n) AS family_n"),
    )
    standard_error = (
        "sqrt(pooled * (1 - pooled) * (1 / n + try_divide(1, family_n - n)))"
    )
    z_score = F.expr(f"try_divide(abs(unwanted / n - usual), {standard_error})")
    significant = lookup(
        siblings.filter("NOT is_rare"), sibling_stats, sibling_key
    ).filter(z_score >= min_contrast)
    first_levels = significant.groupBy(*_NODE_KEY).agg(F.min("level").alias("level"))
    return lookup(significant, first_levels, sibling_key).select(
        *sibling_key, "segment"
    )


def _apply_splits(shapes: DataFrame, forks: DataFrame) -> DataFrame:
    """Advance each path past its node's split via its own branch or the wildcard, or to its end if there is no split."""
    with_split_level = lookup(
        shapes, forks.select(*_NODE_KEY, "level").distinct(), _NODE_KEY, "left"
    )
    branches = forks.selectExpr(*_NODE_KEY, "segment", "segment AS edge")
    joined = with_split_level.withColumn("segment", F.get("segments", "level")).join(
        branches, [*_NODE_KEY, "segment"], "left"
    )
    new_depth = "IF(segment IS NULL, size(segments), level + 1)"
    wildcards = f"repeat('/{ANY_SEGMENT}', {new_depth} - depth - int(edge IS NOT NULL))"
    updates = {
        "template": F.expr(f"concat_ws('/', template || {wildcards}, edge)"),
        "depth": F.expr(new_depth),
    }
    return joined.withColumns(updates).drop("level", "segment", "edge")


def _complete_templates(shapes: DataFrame) -> DataFrame:
    return shapes.withColumn(
        "template",
        F.expr(f"template || repeat('/{ANY_SEGMENT}', size(segments) - depth)"),
    )
