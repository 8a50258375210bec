"""Reports on tags and channels, and on the authors they connect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textwarden.functions.text import normalise_tags
from textwarden.operators.components import connected_components
from textwarden.operators.joins import lookup_join
from textwarden.operators.matching import Matcher
from textwarden.scratch import materialise

# Longer lineages are disproportionately slow to optimise, and to recompute after executor loss.
_ITERATIONS_PER_PLAN = 4


def _flagged_by_tag(
    documents: DataFrame, matcher: Matcher, group_col: str
) -> DataFrame:
    """Compute counts and threat rate per ``group_col`` and tag; a null tag holds group totals."""
    tag = F.explode(F.array_append(normalise_tags("tags"), F.lit(None).cast("string")))
    return materialise(
        matcher.flag(documents)
        .withColumn("tag", tag)
        .groupBy(group_col, "tag")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("flagged").alias("flagged_documents"),
        )
        .withColumn("threat_rate", F.col("flagged_documents") / F.col("documents"))
    )


def threat_rates(documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute the threat rate per source and tag, and its ``lift`` over the source's rate."""
    rates = _flagged_by_tag(documents, matcher, "source")
    overall = rates.where(F.isnull("tag")).select(
        "source", F.col("threat_rate").alias("overall")
    )
    joined = lookup_join(rates.where(F.isnotnull("tag")), overall, ["source"])
    return joined.withColumn("lift", F.try_divide("threat_rate", "overall")).drop(
        "overall"
    )


def find_author_rings(
    documents: DataFrame, matcher: Matcher, max_authors: int = 5
) -> DataFrame:
    """Find connected components of authors who share rare tags on flagged documents.

    A ring's id is its minimum author. Each author of a tag gets an edge only to that tag's minimum
    author, which yields the same components as linking all pairs.
    """
    author_tags = materialise(
        matcher.flagged(documents.where(F.isnotnull("author")))
        .select(F.explode(normalise_tags("tags")).alias("tag"), "author")
        .distinct()
    )
    tag_stats = author_tags.groupBy("tag").agg(
        F.count("*").alias("authors"), F.min("author").alias("least")
    )
    rare_tags = tag_stats.where(F.col("authors").between(2, max_authors))
    members = connected_components(
        lookup_join(author_tags, rare_tags, ["tag"], "inner"), "author", "least"
    )
    members = members.withColumnsRenamed({"node": "author", "component": "ring_id"})
    ring_sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return lookup_join(members, ring_sizes, ["ring_id"])


def propagate_risk(
    documents: DataFrame,
    matcher: Matcher,
    iterations: int = 10,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Compute each author's own threat rate and a ``risk`` propagated through shared tags.

    Each iteration sets a tag's risk to the mean risk of its authors, then sets an author's risk to
    a weighted average of their own threat rate (the prior) and the mean risk of their tags.
    Iterations within one query plan reuse the shuffles of the author-tag edges.
    """
    rates = _flagged_by_tag(documents.where(F.isnotnull("author")), matcher, "author")
    edges = rates.where(F.isnotnull("tag")).select("author", "tag")
    own_risk = F.col("threat_rate").alias("own_risk")
    priors = rates.where(F.isnull("tag")).select("author", own_risk)

    author_risks = priors.withColumn("risk", F.col("own_risk"))
    prior = F.max("own_risk")
    weighted_risk = F.coalesce(
        prior * prior_weight + F.avg("tag_risk") * (1 - prior_weight), prior
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            author_risks = materialise(author_risks)
        authors_by_tag = lookup_join(edges, author_risks, ["author"]).groupBy("tag")
        tag_risks = authors_by_tag.agg(F.avg("risk").alias("tag_risk"))
        author_risks = (
            lookup_join(edges, tag_risks, ["tag"])
            .unionByName(priors, allowMissingColumns=True)
            .groupBy("author")
            .agg(prior.alias("own_risk"), weighted_risk.alias("risk"))
        )
    return author_risks
