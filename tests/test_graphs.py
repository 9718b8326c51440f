"""Test graph algorithms against brute force, using chains long enough to need many iterations."""

from itertools import pairwise
from random import Random

from ratebook.toolkit import graphs
from tests.support.compare import assert_same_rows, frame
from tests.support.settings import settings


def test_connected_components_across_partitions(spark):
    rng = Random(3)
    nodes = rng.sample(range(-100, 1000), 200)
    chain = nodes[:120]
    star = nodes[120:197]
    pair = nodes[197:199]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), pair, pair[::-1]]
    edges += [(nodes[199], nodes[199]), (None, nodes[199])]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots_df = graphs.connected_components(frame(spark, "a long, b long", edges))
    components = chain, star, pair
    assert_same_rows(
        roots_df,
        [
            (n, min(component))
            for component in components
            for n in component
            if n != min(component)
        ],
    )


def test_connected_components_ignores_self_loops(spark):
    assert graphs.connected_components(
        frame(spark, "a long, b long", [(1, 1)])
    ).isEmpty()


def test_dependency_depths_for_jobs_chained_across_resources(spark, monkeypatch):
    monkeypatch.setattr(graphs, "PLAIN_SWEEPS", 1)
    rng = Random(4)
    resources_by_job = {job: {job, job + 1} for job in range(1, 40)}
    resources_by_job |= {
        job: set(rng.sample(range(38, 46), 2)) for job in range(40, 60)
    }
    depth_by_resource, expected = {}, []
    for job, resources in resources_by_job.items():
        depth = 1 + max(depth_by_resource.get(resource, 0) for resource in resources)
        depth_by_resource |= dict.fromkeys(resources, depth)
        expected.append((job, depth))
    rows = [
        (job, resource)
        for job, resources in resources_by_job.items()
        for resource in resources
    ]
    depths_df = graphs.compute_dependency_depths(
        frame(spark, "turn long, card long", rows), "card", max(resources_by_job)
    )
    assert_same_rows(depths_df, expected)
