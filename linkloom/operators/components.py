"""Weakly and strongly connected components (SCCs) of the link graph.

Each component is identified by its smallest page id.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.draws import scramble
from linkloom.operators.chains import MIN_SHORTCUT_LENGTH, with_shortcuts
from linkloom.operators.graph import Graph, TwoWayGraph, is_self_message, own
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    with_reversed_links,
    select_complete_links,
    is_self_link,
)
from linkloom.operators.traversal import run_stride, run_until_converged
from linkloom.plans.lineage import materialize, measure, materialize_to_parquet
from linkloom.plans.skew import lookup


def find_weak_components(links: DataFrame) -> DataFrame:
    """Return each page's weakly connected component as `component_id` and `component_size`."""
    # Randomized labels contract long chains evenly, regardless of page id order.
    return _assign_component_ids(
        _propagate_min_labels(select_complete_links(links), scramble(0, "page_id"))
    )


def _propagate_min_labels(links: DataFrame, initial_label: Column) -> DataFrame:
    """Label each page with the minimum initial label in its weakly connected component.

    Propagate the minimum label for a few iterations, contract pages with the same label into one
    vertex, and recurse on the much smaller contracted graph. The recursion depth is logarithmic in
    the length of the longest chain.
    """
    graph = Graph.build(with_reversed_links(links))
    aggregations = [
        F.min("label").alias("label"),
        (F.min("label") < own("label")).alias("active"),
    ]
    initial_state = graph.pages.select(
        "page_id", initial_label.alias("label"), F.lit(True).alias("active")
    )
    with graph.stepping():
        propagated = run_stride(
            graph, initial_state, lambda messages: graph.receive(messages, aggregations)
        )
        state, metrics = measure(propagated, active=F.count_if("active"))
        labels = state.select("page_id", "label")
        if not metrics["active"]:
            return labels
        # Only pages whose label just changed can still differ from a neighbour.
        neighbour_labels = graph.send(graph.attach(state.where("active")))
        neighbour_labels = materialize(
            neighbour_labels.select("to_page", "label")
            .toDF("page_id", "offer")
            .distinct()
        )
    contracted_links = lookup(neighbour_labels, labels, "page_id").where(
        F.col("offer") != F.col("label")
    )
    contracted_links = materialize_to_parquet(
        contracted_links.select("offer", "label").toDF(*ENDPOINT_COLUMNS).distinct()
    )
    label_mapping = _propagate_min_labels(contracted_links, F.col("page_id")).toDF(
        "label", "merged"
    )
    relabelled = lookup(labels, label_mapping, "label", "left")
    return materialize(
        relabelled.select("page_id", F.coalesce("merged", "label").alias("label"))
    )


def _assign_component_ids(members: DataFrame) -> DataFrame:
    """Assign each page a component id and size, grouping by all columns except `page_id`."""
    key_columns = [name for name in members.columns if name != "page_id"]
    components = members.groupBy(*key_columns).agg(
        F.min("page_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(members, components, key_columns).select(
        "page_id", "component_id", "component_size"
    )


def strong_component_regions(links: DataFrame) -> DataFrame:
    """Return each page's SCC and its bow-tie `region` relative to the largest SCC.

    The region is 'core', 'in' (the page reaches the core), 'out' (the core reaches it) or 'other'.
    """
    graph = TwoWayGraph.of(with_shortcuts(links))
    pages = _find_strong_components(graph)
    core_pivot = pages.orderBy(F.desc("component_size"), "page_id").limit(1)
    # Recompute reachability only if the original pivot was outside the core.
    if any(not (page.downstream and page.upstream) for page in core_pivot.collect()):
        pages = pages.drop("downstream", "upstream").join(
            _compute_pivot_reachability(graph, core_pivot), "page_id"
        )
    region = (
        F.when(F.col("upstream") & F.col("downstream"), "core")
        .when(F.col("upstream"), "in")
        .when(F.col("downstream"), "out")
        .otherwise("other")
    )
    return pages.select(
        "page_id", "component_id", "component_size", region.alias("region")
    )


def _find_strong_components(graph: TwoWayGraph) -> DataFrame:
    """Return each page's SCC and whether the page is `downstream` or `upstream` of a pivot.

    A web graph has one giant component, which almost certainly contains its best-connected page. A
    forward-backward search from that pivot removes it, leaving little for the general algorithm.
    """
    pivot = graph.pages.orderBy(
        F.least("out_along", "out_against").desc(), "page_id"
    ).limit(1)
    reachability = _compute_pivot_reachability(graph, pivot)
    in_pivot_component = F.col("downstream") & F.col("upstream")
    # Components are keyed by the pass that found them and their label in that pass.
    resolved = [
        reachability.where(in_pivot_component).select(
            "page_id", F.lit(0), F.lit(0).cast("long")
        )
    ]
    subgraph = _build_subgraph(graph, reachability.where(~in_pivot_component))
    for pass_number in count(1):
        labels = _find_min_reachable_labels(subgraph, seed=pass_number)
        is_resolved = F.col("ancestor") == F.col("descendant")
        resolved.append(
            labels.where(is_resolved).select("page_id", F.lit(pass_number), "ancestor")
        )
        unresolved = labels.where(
            ~is_resolved & F.col("after_cycle") & F.col("before_cycle")
        )
        if unresolved.isEmpty():
            break
        subgraph = _build_subgraph(
            subgraph, unresolved.select("page_id", "ancestor", "descendant")
        )

    members = reduce(DataFrame.union, resolved).toDF("page_id", "found_in", "label")
    singleton_defaults = {
        "component_id": F.coalesce("component_id", "page_id"),
        "component_size": F.coalesce("component_size", F.lit(1)),
    }
    pages = reachability.join(
        _assign_component_ids(members), "page_id", "left"
    ).withColumns(singleton_defaults)
    return materialize(pages)


def _value_in_direction(column: str, direction: str) -> Column:
    """Return the sender's value if its link runs in `direction`, otherwise null."""
    return F.when(F.col(direction), F.col(column))


def _compute_pivot_reachability(graph: TwoWayGraph, pivot: DataFrame) -> DataFrame:
    """Flag whether each page is reachable from the pivot (`downstream`) or reaches it (`upstream`)."""
    flags = {"downstream": "along", "upstream": "against"}
    initial_state = pivot.select(
        "page_id", *[F.lit(True).alias(name) for name in (*flags, "active")]
    )
    propagated = {
        name: F.col(name) & (is_self_message() | F.col(direction))
        for name, direction in flags.items()
    }
    newly_downstream, newly_upstream = (
        F.max(propagated[name]) & ~F.coalesce(own(name), F.lit(False)) for name in flags
    )
    aggregations = [
        *[F.max(propagated[name]).alias(name) for name in flags],
        (newly_downstream | newly_upstream).alias("active"),
    ]
    has_flag = propagated["downstream"] | propagated["upstream"]
    state = run_until_converged(
        graph,
        initial_state,
        lambda messages: graph.receive(messages.where(has_flag), aggregations),
        final=F.col("downstream") & F.col("upstream"),
    )
    reachability = graph.pages.join(state, "page_id", "left").select("page_id", *flags)
    with graph.stepping():
        return materialize(reachability.fillna(False))


def _find_min_reachable_labels(graph: TwoWayGraph, seed: int) -> DataFrame:
    """Assign random labels and find each page's minimum ancestor and descendant labels.

    If the two are equal, the page is in the same SCC as the page assigned that label. Pages that
    differ in either label are in different SCCs. The same iterations trim the graph in both
    directions: a page that is not both `after_cycle` and `before_cycle` is a singleton component.
    Shortcuts do not speed up trimming, so convergence does not wait for it on long chains; the
    labels split those chains for the next pass.
    """
    label = scramble(seed, "page_id")
    updates = {
        "ancestor": F.least(
            own("ancestor"), F.min(_value_in_direction("ancestor", "along"))
        ),
        "descendant": F.least(
            own("descendant"), F.min(_value_in_direction("descendant", "against"))
        ),
        "after_cycle": F.count_if(_value_in_direction("after_cycle", "along")) > 0,
        "before_cycle": F.count_if(_value_in_direction("before_cycle", "against")) > 0,
    }
    ancestor_changed, descendant_changed, after_changed, before_changed = (
        value != own(name) for name, value in updates.items()
    )
    changed = (
        ancestor_changed
        | descendant_changed
        | ((after_changed | before_changed) & (own("step") < MIN_SHORTCUT_LENGTH))
    )
    active = changed | updates["after_cycle"] | updates["before_cycle"]
    aggregations = [value.alias(name) for name, value in updates.items()]
    aggregations += [
        changed.alias("changed"),
        active.alias("active"),
        (own("step") + 1).alias("step"),
    ]
    initial_state = graph.pages.select(
        "page_id",
        label.alias("ancestor"),
        label.alias("descendant"),
        F.lit(0).alias("step"),
    )
    initial_state = initial_state.withColumns(
        dict.fromkeys(["after_cycle", "before_cycle", "active"], F.lit(True))
    )
    return run_until_converged(
        graph,
        initial_state,
        lambda messages: graph.receive(messages, aggregations),
        changing="changed",
    )


def _build_subgraph(graph: TwoWayGraph, pages: DataFrame) -> TwoWayGraph:
    """Build the two-way subgraph of links between distinct pages that match on all other columns."""
    pages = pages.select(
        "page_id", F.struct(*pages.drop("page_id").columns).alias("kind")
    )
    with graph.stepping():
        out_links = graph.send(graph.attach(pages))
        out_links = materialize(
            out_links.selectExpr("page_id AS from_page", "to_page", "kind")
        )
    internal_links = lookup(out_links, pages.toDF("to_page", "to_kind"), "to_page")
    internal_links = internal_links.where(
        (F.col("kind") == F.col("to_kind")) & ~is_self_link()
    )
    return TwoWayGraph.of(
        materialize_to_parquet(internal_links.select(*ENDPOINT_COLUMNS))
    )
