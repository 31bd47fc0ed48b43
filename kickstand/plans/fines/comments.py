"""Cluster spelling variants of fine comments, since typos split one phrase across several report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.text import normalize_comment
from kickstand.operators.folds import least, total
from kickstand.operators.graph import connected_components
from kickstand.operators.salting import with_group_totals
from kickstand.operators.spelling import one_edit_links
from kickstand.plans.fines.selection import is_normalized_fine, deduplicate_payments
from kickstand.sources.scratch import materialize


def cluster_comments(payments: DataFrame) -> DataFrame:
    """Cluster comments transitively linked by single edits, using each cluster's most frequent variant as canonical."""
    normalized = deduplicate_payments(
        payments.filter(is_normalized_fine()),
        normalize_comment("comment_text").alias("wording"),
    )
    counts = normalized.groupBy("wording").agg(F.count("*").alias("payments"))
    # Use compact surrogate IDs in place of arbitrarily long text. Materializing them before use keeps them stable.
    variants = materialize(counts.withColumn("node", F.monotonically_increasing_id()))

    components = connected_components(one_edit_links(variants, "node", "wording"))
    labelled = variants.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = with_group_totals(
        materialize(labelled),
        ["component"],
        most_used=least(F.struct(-F.col("payments"), "wording")),
        cluster_size=total(F.lit(1)),
    )
    return clusters.select(
        "wording",
        "payments",
        F.col("most_used.wording").alias("canonical"),
        "cluster_size",
    )
