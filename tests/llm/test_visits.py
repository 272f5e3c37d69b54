"""Tests for filtering and partitioning hash cell probes."""

from collections import Counter

import numpy as np
import pyarrow as pa

from restitch.llm.visits import (
    PROBE_DTYPE,
    PROBES_PER_BUCKET,
    partition_into_blocks,
    find_candidate_probes,
)

FIELDS = ("cell", "node", "table", "lives", "core")


def collect_filtered_visits(spark, rows, num_partitions):
    def to_probes(batch):
        probes = np.zeros(len(batch), PROBE_DTYPE)
        for name in batch.schema.names:
            probes[name] = batch[name].to_numpy(zero_copy_only=False)
        return probes

    probes_df = spark.createDataFrame(pa.table(dict(zip(FIELDS, zip(*rows)))))
    candidates_df = find_candidate_probes(
        probes_df.repartitionByRange(num_partitions, "node"),
        to_probes,
        37 * PROBES_PER_BUCKET,
    )
    return sorted(map(tuple, candidates_df.collect()))


def test_keeps_only_cells_with_a_home_probe_and_a_collision(spark):
    rng = np.random.default_rng(5)
    cells = rng.choice(rng.integers(-(2**63), 2**63, 3_000), 4_000).tolist()
    rows = [
        (cell, node, node % 8, node % 3 == 0, node % 5)
        for node, cell in enumerate(cells)
    ]
    probe_counts = Counter(cells)
    home_cells = {cell for cell, _, _, is_home, _ in rows if is_home}
    assert collect_filtered_visits(spark, rows, 4) == sorted(
        row for row in rows if row[0] in home_cells and probe_counts[row[0]] > 1
    )


def test_single_probe_collides_with_probes_in_another_partition(spark):
    home_probes = [(7, node, 0, True, 1) for node in range(1, 21)]
    neighbor_probes = [(9, node, 0, False, 1) for node in range(38, 58)]
    unmatched_probes = [(100 + node, node, 0, True, -1) for node in range(100, 400)]
    single_probes = [(7, 500, 0, False, -1), (9, 501, 0, True, -1)]
    expected = (
        home_probes + neighbor_probes + [(*row[:-1], None) for row in single_probes]
    )
    assert collect_filtered_visits(
        spark, home_probes + neighbor_probes + unmatched_probes + single_probes, 3
    ) == sorted(expected)


def test_skewed_cell_is_distributed_across_all_buckets():
    probes = np.zeros(10_000, PROBE_DTYPE)
    probes["cell"], probes["node"] = 2**63 - 1, np.arange(len(probes))
    sizes = [
        len(block) // PROBE_DTYPE.itemsize
        for block in partition_into_blocks(probes, 50)["block"]
    ]
    assert len(sizes) == 50 and max(sizes) <= 202
