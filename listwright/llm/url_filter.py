"""Judging URLs by rules, and by the link graph where no rule fits.

Hosts whose pages the rules mostly allow are trusted, and those whose pages they mostly block are
distrusted. Trust flows along the links between hosts by personalised PageRank (Gyöngyi et al.,
2004). Distrust flows against them, since it is linking to a blocked host that gives a site away
(Krishnan and Raj, 2006). Everything is done with built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwright.llm.expressions import ascii_lower
from listwright.llm.staging import store
from listwright.operators.joins import skew_lookup_join, union_all

ALLOW, BLOCK = "allow", "block"

# The host and the path of a URL.
_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)"
# The host of an anchor with an absolute target. A relative link stays on its host.
_LINK_PATTERN = r"""<[aA]\s(?:[^<>]*?\s)?(?i:href\s*+=\s*+["']?\s*+(?:https?:)?)//([^/?#\s"'<>]++)"""


@dataclass(frozen=True)
class PropagationConfig:
    """Each seed starts with a mass of 1, of which every step passes on ``damping``.

    The walk ends when no host has more than ``tolerance`` left to pass on. A host is blocked if
    its distrust exceeds its trust by ``block_margin`` or more.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    block_margin: float = 0.01

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "damping must be from 0 to below 1, and tolerance positive"
            )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``host``, ``path`` and
    ``verdict``. A rule fits its host and all subdomains if the URL's path starts with its own. The
    longest rule wins, and of equally long ones a blocking one. Without a rule, the host's scores
    decide. A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null
    html has no links, and rules with a null are ignored.
    """
    url, html = (F.coalesce(name, F.lit("")) for name in ("url", "html"))
    linked = F.transform(
        F.regexp_extract_all(html, F.lit(_LINK_PATTERN), 1), ascii_lower
    )
    parsed = store(
        pages.select(
            "page_id",
            ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
            F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
            F.array_distinct(linked).alias("linked"),
        )
    )
    ruled = _match_url_rules(parsed.drop("linked"), rules)
    links = parsed.select(
        F.col("host").alias("source"), F.explode("linked").alias("target")
    )
    scores = store(
        propagate_trust(
            links.filter("source != ''"), _select_seed_hosts(ruled), propagation
        )
    )

    suspect = F.col("distrust") - F.col("trust") >= propagation.block_margin
    verdict = F.coalesce("verdict", F.when(suspect, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    scored = skew_lookup_join(ruled, scores, "host", profile=parsed).fillna(
        0.0, ["trust", "distrust"]
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """The ``trust`` and ``distrust`` of each ``host`` that a walk from the seeds reaches.

    ``links`` has ``source`` and ``target``; repeats, self-links and nulls are ignored. ``seeds``
    has ``host`` and ``verdict``. A score is the host's personalised PageRank times the number of
    seeds. Mass that meets a dead end is not handed back, so no host's score depends on parts of
    the graph that do not lead to it. Both walks share each step, and each step is stored.
    """
    steps = store(_compute_transition_weights(links))
    moving = store(
        seeds.select("verdict", "host").distinct().withColumn("mass", F.lit(1.0))
    )
    visits = [moving]
    while not moving.filter(F.col("mass") > propagation.tolerance).isEmpty():
        passed_on = F.sum(propagation.damping * F.col("mass") * F.col("share"))
        moved = skew_lookup_join(steps, moving, ["verdict", "host"], "inner")
        arrived = moved.groupBy("verdict", F.col("next").alias("host"))
        moving = store(arrived.agg(passed_on.alias("mass")))
        visits.append(moving)

    def score(verdict: str) -> Column:
        mass = F.when(F.col("verdict") == verdict, F.col("mass")).otherwise(0.0)
        return (1 - propagation.damping) * F.sum(mass)

    by_host = union_all(visits).groupBy("host")
    return by_host.agg(score(ALLOW).alias("trust"), score(BLOCK).alias("distrust"))


def _compute_transition_weights(links: DataFrame) -> DataFrame:
    """For both walks, the ``share`` of a host's mass that goes to each ``next`` host."""
    edges = store(
        links.select("source", "target").filter("source != target").distinct()
    )
    forwards = edges.select(F.lit(ALLOW), "source", "target")
    backwards = edges.select(F.lit(BLOCK), "target", "source")
    steps = forwards.union(backwards).toDF("verdict", "host", "next")
    shares = steps.groupBy("verdict", "host").agg((1 / F.count("*")).alias("share"))
    return skew_lookup_join(steps, store(shares), ["verdict", "host"], "inner")


def _match_url_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Pages with the winning ``rule`` and its ``verdict``. Rules are joined once for each host."""
    name = F.concat(ascii_lower(F.col("host")), "path")
    offer = F.struct(
        F.length(name).alias("length"), "verdict", name.alias("rule"), "path"
    )
    complete = rules.dropna(subset=["host", "path", "verdict"])
    rules = store(
        complete.select(
            ascii_lower(F.col("host")).alias("domain"), offer.alias("offer")
        )
    )

    deepest = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.transform(
        F.sequence(F.lit(1), F.lit(deepest)),
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    hosts = pages.select("host").distinct()
    under = store(hosts.withColumn("domain", F.explode(F.array_distinct(domains))))
    offered = skew_lookup_join(under, rules, "domain", "inner").groupBy("host")
    offers = store(offered.agg(F.collect_set("offer").alias("offers")))

    best = F.array_max(
        F.filter("offers", lambda offer: F.col("path").startswith(offer["path"]))
    )
    chosen = skew_lookup_join(pages, offers, "host").withColumn("best", best)
    return chosen.select(*pages.columns, "best.rule", "best.verdict")


def _select_seed_hosts(ruled: DataFrame) -> DataFrame:
    """The hosts on more than half of whose pages the rules agree."""

    def mostly(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    majority = F.when(mostly(ALLOW), ALLOW).when(mostly(BLOCK), BLOCK)
    return ruled.groupBy("host").agg(majority.alias("verdict")).dropna()
