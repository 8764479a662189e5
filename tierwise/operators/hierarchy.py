"""Resolve contacts to their root account in a hierarchy of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tierwise.operators.joins import join_dimension
from tierwise.sources.scratch import materialize


def find_account_roots(contacts: DataFrame) -> DataFrame:
    """Return each contact's ``root_id`` and ``n_hops``, or set ``in_loop`` if it reaches a cycle.

    A root is a contact whose parent is null or itself, or an id without a row. Most contacts
    are leaves, so only the edges between parents are traversed iteratively, and all other
    contacts inherit their parent's result in a single join.
    """
    has_parent = coalesce(col("parent_id") != col("contact_id"), lit(False))
    edges = contacts.filter(has_parent).select(
        "contact_id",
        col("parent_id").alias("reached"),
        lit(1).cast("long").alias("n_hops"),
        lit(False).alias("at_root"),
    )
    parents = edges.select(col("reached").alias("contact_id")).distinct()
    paths = _extend_paths(
        edges, _resolve_roots(edges.join(parents, "contact_id", "left_semi"))
    )

    at_root = col("at_root")
    non_roots = paths.select(
        "contact_id",
        when(at_root, col("reached")).alias("root_id"),
        when(at_root, col("n_hops")).alias("n_hops"),
        (~at_root).alias("in_loop"),
    )
    roots = contacts.filter(~has_parent).selectExpr(
        "contact_id", "contact_id as root_id", "0L as n_hops", "false as in_loop"
    )
    return roots.unionByName(non_roots)


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping, doubling the length of unresolved paths in each iteration.

    If any unresolved path leads to a root, the shortest such path resolves in the next iteration.
    Once an iteration resolves none, all remaining paths must therefore lead into cycles.
    """
    paths = materialize(edges)
    n_unresolved = paths.count()
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        extended = _extend_paths(paths.filter("not at_root"), paths)
        paths = materialize(extended.unionByName(paths.filter("at_root")))
        n_unresolved, prev_n_unresolved = (
            paths.filter("not at_root").count(),
            n_unresolved,
        )
    return paths


def _extend_paths(paths: DataFrame, next_paths: DataFrame) -> DataFrame:
    """Extend each path with the one starting at its endpoint, or set ``at_root`` if there is none."""
    continuations = next_paths.select(
        col("contact_id").alias("reached"),
        struct("reached", "n_hops", "at_root").alias("rest"),
    )
    return join_dimension(paths, continuations, ["reached"], "left").selectExpr(
        "contact_id",
        "coalesce(rest.reached, reached) as reached",
        "n_hops + coalesce(rest.n_hops, 0) as n_hops",
        "coalesce(rest.at_root, true) as at_root",
    )
