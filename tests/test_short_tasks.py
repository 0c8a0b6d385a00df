"""Tests that worker overhead stays low between the many short tasks in model training."""

import gc

import numpy as np

from pricewright.models import boosting


def test_workers_exclude_library_objects_from_gc_scans(spark):
    def count_gc_tracked_objects(_):
        yield np.array(len(gc.get_objects()))

    assert (
        boosting._summed(
            spark.sparkContext.parallelize([], 1), count_gc_tracked_objects
        )
        < 25_000
    )
