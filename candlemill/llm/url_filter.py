"""Filter pages by URL, propagating blocks to aliases so that a blocked page cannot reappear under another URL.

Redirects and canonical links form an undirected graph whose connected components are the alias groups. A block rule
that matches any URL in a group applies to all the others, except those that match an allow rule themselves.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.components import connected_components
from candlemill.llm.frames import unnest_columns, sanitize_text, nest_columns
from candlemill.llm.page_links import extract_declared_links
from candlemill.llm.urls import (
    ALLOW,
    BLOCK,
    extract_host,
    find_longest_matching_rules,
    extract_path,
    normalize_url,
)
from candlemill.operators.salting import join_lookup
from candlemill.runtime import materialize_as_table


def classify_urls(df: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` columns based on each row's ``url``.

    See :func:`~candlemill.llm.urls.find_longest_matching_rules` for the format of ``rules``. ``links`` has ``url`` and
    ``target`` columns; rules apply to both endpoints even if they are not in ``df``. URLs with the same normalized
    form are also aliases.

    A URL's own matching ``rule`` always determines its verdict. Without one, the URL is blocked if any alias is
    blocked, and allowed otherwise. Allow rules therefore apply only to the URLs they match and do not propagate along
    links. ``blocked_by`` is the rule that caused the block, or the lexicographically smallest if there are several.

    All rows and their other columns are preserved, including duplicate rows. A URL that is null or has no ``://`` has
    an empty host and path, no rule and no aliases, and is allowed. If there are no rules, every URL is allowed.
    """
    keyed_df = nest_columns(df, url=sanitize_text("url"))
    classified_df = join_lookup(
        keyed_df,
        _compute_url_decisions(keyed_df.select("url"), rules, links),
        ["url"],
        "left",
    )
    return unnest_columns(
        classified_df,
        host=extract_host("url"),
        path=extract_path("url"),
        rule=F.col("rule"),
        verdict=F.when(F.col("blocked_by").isNull(), ALLOW).otherwise(BLOCK),
        blocked_by=F.col("blocked_by"),
    )


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return the ``pages`` that :func:`classify_urls` allows, using links in their ``html`` and crawl ``redirects``."""
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    keyed_df = nest_columns(pages, url=sanitize_text("url"))
    blocked_df = (
        _compute_url_decisions(keyed_df.select("url"), rules, links)
        .filter("blocked_by IS NOT NULL")
        .drop("rule")
    )
    return unnest_columns(
        join_lookup(keyed_df, blocked_df, ["url"], "left").filter("blocked_by IS NULL")
    )


def _compute_url_decisions(
    urls: DataFrame, rules: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``url``, ``rule`` and ``blocked_by`` for each distinct URL with a matching rule or a blocked alias."""
    links = materialize_as_table(
        links.select(
            *(sanitize_text(col_name).alias(col_name) for col_name in ("url", "target"))
        ).distinct()
    )
    all_urls_df = urls.union(
        links.select(F.explode(F.array("url", "target")))
    ).withColumn("plain", normalize_url("url"))
    stacked_urls = F.stack(F.lit(2), "url", F.lit(True), "plain", F.lit(False)).alias(
        "url", "is_mentioned"
    )
    variants_df = all_urls_df.select(
        _url_node_id(F.col("plain")).alias("node"), stacked_urls
    ).filter("url IS NOT NULL")
    url_nodes_df = materialize_as_table(
        variants_df.groupBy("node", "url").agg(
            F.max("is_mentioned").alias("is_mentioned")
        )
    )

    edges_df = materialize_as_table(
        links.select(
            *(
                _url_node_id(normalize_url(col_name)).alias(col_name)
                for col_name in ("url", "target")
            )
        )
    )
    alias_groups_df = join_lookup(
        url_nodes_df,
        connected_components(edges_df.dropna(), "url", "target"),
        ["node"],
        "left",
    )
    alias_groups_df = alias_groups_df.selectExpr(
        "url", "is_mentioned", "coalesce(root, node) AS alias_group"
    )
    url_rules_df = materialize_as_table(
        alias_groups_df.join(
            find_longest_matching_rules(url_nodes_df, rules).hint("merge"),
            "url",
            "left",
        )
    )

    blocked_groups_df = (
        url_rules_df.filter(F.col("action") == BLOCK)
        .groupBy("alias_group")
        .agg(F.min("rule").alias("inherited"))
    )
    matched_df, unmatched_df = (
        url_rules_df.filter(f"is_mentioned AND rule IS {null_check}")
        for null_check in ("NOT NULL", "NULL")
    )
    inherited_blocks_df = join_lookup(
        unmatched_df, materialize_as_table(blocked_groups_df), ["alias_group"]
    ).select("url", "rule", "inherited")
    return materialize_as_table(
        matched_df.selectExpr(
            "url", "rule", f"if(action = '{BLOCK}', rule, null) AS blocked_by"
        ).union(inherited_blocks_df)
    )


def _url_node_id(normalized_url: Column) -> Column:
    """Hash a normalized URL to a 128-bit node id so that graph rows have a fixed size."""
    return F.unhex(F.substring(F.sha2(normalized_url, 256), 1, 32))
