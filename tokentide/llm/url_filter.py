"""Classify URLs by rules, falling back to host reputation in the link graph, using only Spark SQL.

Trust propagates from trusted hosts along links (Gyöngyi et al., 2004). Distrust propagates from blocked hosts
along reversed links (Krishnan and Raj, 2006), since a site is responsible for its outbound links, not its
inbound ones. Both are computed as personalised PageRank over the host graph.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tokentide.llm.common import ascii_lower, null_to_empty
from tokentide.operators.skew import lookup_join, materialize
from tokentide.session import (
    cpu_bound_task_count,
    cached,
    max_group_rows,
    run_concurrently,
)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Captures the host of an absolute link. Comments and scripts match with an empty capture, so their links are skipped.
LINKED_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s>]+))"""
)

# Hosts with more edges than the per-task limit are salted; `piece` is the salt.
EDGE_PARTITION_KEY = ["source", "piece"]

# A host's cumulative score and the weight it received in each of the last three iterations.
PAGERANK_STATE_COLUMNS = ["source", "score", "weight", "last", "last_but_one"]


class Rule(NamedTuple):
    """A `verdict` ("allow" or "block") for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a rule from a line such as `block example.org/ads/`."""
        verdict, _, url_prefix = line.partition(" ")
        host, slash, path = url_prefix.partition("/")
        return cls(verdict, host, slash + path)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is no `://`."""
    return ascii_lower(regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct edges (`source`, `target`) between different hosts from the links in each page's `html`."""
    targets = array_distinct(regexp_extract_all("html", lit(LINKED_HOST_PATTERN), 1))
    links = pages.select("url", explode(targets).alias("target")).filter("target != ''")
    edges = links.select(
        url_host("url").alias("source"), ascii_lower("target").alias("target")
    )
    return edges.filter("source != '' AND source != target").distinct()


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the `score` of each `host` reachable from `seeds` (`host`, `weight`) via `edges`.

    A host's score is its seed weight plus `damping` times its inbound contributions; each source splits its score
    evenly across its edges. Dangling nodes do not redistribute weight, so only seeds that reach a host affect it.

    Iteration stops when the remaining iterations could add at most `tolerance`, or when each update is so close
    to a scaled copy of the one two iterations earlier that the rest can be extrapolated as a geometric series
    (Kamvar et al., 2003) within that tolerance. The edges are partitioned and sorted once and never reshuffled.
    """
    initial_state = seeds.filter("weight > 0").selectExpr(
        "host AS source", "weight AS score", "weight", "0D AS last", "0D"
    )
    scores, mass, residual = _run_pagerank_iteration(
        initial_state.toDF(*PAGERANK_STATE_COLUMNS), 0.0
    )
    mass_history = [mass]
    decay = 0.0
    tail_factor = damping / (1 - damping)
    salted_edges, hub_salts = _partition_edges(edges)
    with cached(salted_edges, eager=mass > 0):
        while min(mass, residual / (1 - decay)) * tail_factor > tolerance:
            active_edges = (
                scores.filter("weight > 0")
                .join(hub_salts, "source", "left")
                .fillna(0, "piece")
                .join(salted_edges, EDGE_PARTITION_KEY)
            )
            contribution = damping * col("weight") / col("degree")
            messages = active_edges.select(
                "target", contribution, contribution, lit(0.0), lit(0.0)
            )
            decay = (
                mass_history[-1] / mass_history[-3]
                if len(mass_history) > 2
                else damping**2
            )
            shifted_state = scores.selectExpr(
                "source", "score", "0D", "weight", "last"
            ).toDF(*PAGERANK_STATE_COLUMNS)
            scores, mass, residual = _run_pagerank_iteration(
                shifted_state.union(messages), decay
            )
            mass_history.append(mass)
    extrapolation_factor = (
        decay / (1 - decay) if mass * tail_factor > tolerance else 0.0
    )
    return scores.select(
        col("source").alias("host"),
        expr(f"score + (weight + last) * {extrapolation_factor}D AS score"),
    )


def _run_pagerank_iteration(
    contributions: DataFrame, decay: float
) -> tuple[DataFrame, float, float]:
    """Sum contributions per host and return the materialized state, the total new weight and the residual.

    The residual is the L1 distance between the new weights and `decay` times those from two iterations earlier.
    """
    metrics = Observation()
    residual = F.abs(col("weight") - decay * col("last_but_one"))
    summed = contributions.groupBy("source").agg(
        *[F.sum(name).cast("double").alias(name) for name in PAGERANK_STATE_COLUMNS[1:]]
    )
    state = materialize(
        summed.observe(
            metrics, F.sum("weight").alias("moving"), F.sum(residual).alias("drift")
        ),
        "scores",
    )
    return state, metrics.get["moving"] or 0.0, metrics.get["drift"] or 0.0


def _partition_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges with their source's `degree`, partitioned by `EDGE_PARTITION_KEY`, and the skewed hosts' salts."""
    degrees = edges.groupBy("source").agg(count("*").alias("degree"))
    n_salts = ceil(col("degree") / max_group_rows(edges.sparkSession))
    hub_salts = degrees.filter(n_salts > 1).select(
        "source", explode(sequence(lit(0), n_salts - 1)).alias("piece")
    )
    salted_edges = lookup_join(edges, degrees, ["source"]).withColumn(
        "piece", pmod(xxhash64("target"), n_salts)
    )
    return salted_edges.repartition(
        cpu_bound_task_count(edges), *EDGE_PARTITION_KEY
    ).sortWithinPartitions(*EDGE_PARTITION_KEY), materialize(hub_salts, "hubs")


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` that receives either, from `seeds` with the same columns."""
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("Damping must lie between 0 and 1, and the tolerance above 0.")
    edges, seeds = materialize(edges, "links"), materialize(seeds, "seeds")
    reversed_edges = edges.selectExpr("target AS source", "source AS target")
    trust, distrust = run_concurrently(
        edges.sparkSession,
        lambda: personalized_pagerank(
            edges, seeds.selectExpr("host", "trust AS weight"), damping, tolerance
        ),
        lambda: personalized_pagerank(
            reversed_edges,
            seeds.selectExpr("host", "distrust AS weight"),
            damping,
            tolerance,
        ),
    )
    reputation = trust.toDF("host", "trust").join(
        distrust.toDF("host", "distrust"), "host", "full"
    )
    return materialize(reputation.fillna(0.0), "reputation")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule that matches a row's `host` and `path`."""
    if unknown_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule's verdict is allow or block, not {sorted(unknown_verdicts)}."
        )
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = concat(lit("."), "host").endswith(
            ascii_lower(lit(f".{host}"))
        ) & col("path").startswith(path)
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
    return matched_rule


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = 0.2,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each row of `pages` (`page_id`, `url`, `html`).

    The longest matching rule applies, with block taking precedence on ties. An unmatched URL is blocked if its
    host's distrust exceeds its trust by more than `threshold`; an isolated seed of weight 1 scores 1.
    Scores are accurate to within `tolerance`, relative to the threshold, or absolute if the threshold is 0.
    Hosts are seeded with the fractions of their pages that the rules allow and block. `rules` compile to a single
    expression, so pass long host lists as `seeds` (`host`, `trust`, `distrust`), which add to the rule-based seeds.

    A null or malformed URL has an empty host and path and is allowed. Null html has no links, and URLs and pages
    are never truncated. Duplicate rows get the same verdict. Empty input gives empty output, and
    extra columns are ignored.
    """
    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    with_rule = urls.withColumn("rule", _longest_matching_rule(rules))
    all_seeds = with_rule.groupBy("host").agg(
        expr("count_if(rule.verdict = 'allow') / count(*)").alias("trust"),
        expr("count_if(rule.verdict = 'block') / count(*)").alias("distrust"),
    )
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(ascii_lower("host"), "trust", "distrust")
        )
    reputation = compute_host_reputation(
        extract_host_links(pages),
        all_seeds,
        damping,
        tolerance * (abs(threshold) or 1.0),
    )
    reputation_verdict = when(
        col("distrust") - col("trust") > threshold, "block"
    ).otherwise("allow")
    return (
        lookup_join(with_rule, reputation, ["host"], "left")
        .fillna(0.0, ["trust", "distrust"])
        .select(
            *urls.columns,
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", reputation_verdict).alias("verdict"),
            "trust",
            "distrust",
        )
    )
