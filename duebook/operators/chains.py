"""Traverse clearing chains to any depth, using shortest paths and connected components.

Both algorithms repeat a few joins until convergence. Each iteration is written to the shared
checkpoint directory and roughly halves the remaining length of a linear chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from duebook.functions.ledger import (
    DOCUMENT_KEY,
    CLEARING_GROUP_KEY,
    HAS_CLEARING_GROUP,
    IS_DEPOSIT,
    IS_INVOICE,
    IS_TRANSFER,
    LINE_ID,
)
from duebook.operators.skew import skew_join
from duebook.sources.scratch import iterate_until, materialize

# On a cycle, a contracted path doubles in length every iteration. No shortest path is this long.
_MAX_PATH_LENGTH = 2**31 - 1


def _keep_shortest_paths(ways: DataFrame) -> DataFrame:
    """Keep each document's shortest path to an invoice group and to each ``next_doc``."""
    return (
        ways.filter(f"NOT (doc <=> next_doc) AND steps <= {_MAX_PATH_LENGTH}")
        .groupBy("doc", "next_doc")
        .agg(expr("min(struct(steps, reached_year, reached_doc, is_new)) AS way"))
        .select("doc", "next_doc", "way.*")
    )


def _extend_paths(ways: DataFrame) -> DataFrame:
    """Propagate completed paths to predecessors and contract documents with one outgoing edge."""
    successors = (
        ways.groupBy("doc")
        .agg(
            expr("count(next_doc) AS exits"),
            expr(
                "min(struct(next_doc, steps)) FILTER (WHERE next_doc IS NOT NULL) AS exit"
            ),
            expr(
                "min(struct(steps, reached_year, reached_doc)) FILTER (WHERE next_doc IS NULL) "
                "AS best"
            ),
        )
        .withColumnRenamed("doc", "next_doc")
    )
    extended_paths = skew_join(ways, successors, ["next_doc"]).selectExpr(
        "doc",
        """stack(3,
            NULL, steps + best.steps, best.reached_year, best.reached_doc, true,
            exit.next_doc, if(exits = 1, steps + exit.steps, NULL), NULL, NULL, false,
            next_doc, if(exits > 1, steps, NULL), NULL, NULL, false
        ) AS (next_doc, steps, reached_year, reached_doc, is_new)""",
    )
    completed_paths = ways.filter("next_doc IS NULL").withColumn("is_new", lit(False))
    return _keep_shortest_paths(completed_paths.unionByName(extended_paths))


def _has_converged(ways: DataFrame) -> bool:
    return not ways.selectExpr("bool_or(is_new) AND count(next_doc) > 0").first()[0]


def _find_nearest_invoice_groups(
    hops: DataFrame, invoice_groups: DataFrame
) -> DataFrame:
    """Find the nearest clearing group with invoices that is reachable from each child document.

    A path leads from ``doc`` to ``next_doc``. When that is null, the path is complete and ends at
    an invoice group. Once an iteration improves no completed path, no later one can, so the
    search also terminates on cycles.
    """
    initial_paths = skew_join(
        hops, invoice_groups, CLEARING_GROUP_KEY, "left"
    ).selectExpr(
        "doc_id AS doc",
        "if(holds_invoices, NULL, clearing_doc) AS next_doc",
        "1L AS steps",
        "if(holds_invoices, clearing_year, NULL) AS reached_year",
        "if(holds_invoices, clearing_doc, NULL) AS reached_doc",
        "holds_invoices IS TRUE AS is_new",
    )
    paths = iterate_until(
        _keep_shortest_paths(initial_paths), _extend_paths, _has_converged, "ways"
    )
    return paths.filter("next_doc IS NULL").selectExpr(
        "doc AS clearing_doc", "steps", "reached_doc", "reached_year"
    )


def compute_clearing_chain_reach(ledger: DataFrame) -> DataFrame:
    """Return the nearest clearing group with invoices and its hop count, per cleared deposit."""
    cleared_items = ledger.filter(f"is_cleared AND {HAS_CLEARING_GROUP}")
    invoice_groups = (
        cleared_items.filter(f"is_current AND {IS_INVOICE}")
        .selectExpr(*CLEARING_GROUP_KEY, "true AS holds_invoices")
        .distinct()
    )
    nearest_groups = _find_nearest_invoice_groups(
        cleared_items.filter(IS_TRANSFER), invoice_groups
    )
    deposits = cleared_items.filter(f"is_current AND {IS_DEPOSIT}")
    deposits = skew_join(deposits, invoice_groups, CLEARING_GROUP_KEY, "left")
    return skew_join(deposits, nearest_groups, ["clearing_doc"], "left").selectExpr(
        f"{LINE_ID} AS line_id",
        "customer_id",
        "amount",
        "if(holds_invoices, 0, int(steps)) AS hops",
        "if(holds_invoices, clearing_doc, reached_doc) AS reached_doc",
        "if(holds_invoices, clearing_year, reached_year) AS reached_year",
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(parent) AS lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    return (
        edges.selectExpr("stack(2, node, 1, parent, 0) AS (id, parents)")
        .groupBy("id")
        .agg(expr("sum(parents) > 0 AND count(*) > 1 AS is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    large_star_edges = skew_join(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )
    small_star_edges = skew_join(
        large_star_edges, _get_min_parents(large_star_edges), ["node"]
    ).selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
    return small_star_edges.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component. That root node has no row itself.

    ``edges`` must satisfy ``parent < node``. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), as aggregations and
    joins, so no task ever holds a node's full adjacency list.
    """
    return iterate_until(
        edges.distinct(), _run_star_contraction, _is_star_forest, "edges"
    )


def build_settlement_clusters(cleared_items: DataFrame) -> DataFrame:
    """Cluster clearing groups that share a document, directly or transitively, into settlements."""
    lines = materialize(
        cleared_items.filter(HAS_CLEARING_GROUP).selectExpr(
            *DOCUMENT_KEY,
            "customer_id",
            "concat(clearing_year, '|', clearing_doc) AS group_id",
        ),
        "grouped_lines",
    )
    # Link each document's groups to its minimum group ID to avoid generating all pairwise edges.
    shared_documents = (
        lines.groupBy(*DOCUMENT_KEY)
        .agg(expr("min(group_id) AS parent"), expr("max(group_id) AS highest"))
        .filter("parent != highest")
    )
    edges = skew_join(
        lines, shared_documents, DOCUMENT_KEY, residual="group_id != parent"
    )
    roots = connected_components(edges.selectExpr("group_id AS node", "parent"))

    members = lines.groupBy("group_id", "customer_id").agg(
        expr("count(*) AS line_count")
    )
    members = skew_join(members, roots.toDF("group_id", "root"), ["group_id"], "left")
    members = materialize(
        members.selectExpr("* EXCEPT (root)", "coalesce(root, group_id) AS cluster_id"),
        "members",
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        expr("count(DISTINCT group_id) AS cluster_groups"),
        expr("sum(line_count) AS cluster_lines"),
        expr("count(DISTINCT customer_id) AS cluster_customers"),
    )
    return skew_join(
        members.select("group_id", "cluster_id").distinct(),
        cluster_sizes,
        ["cluster_id"],
    )
