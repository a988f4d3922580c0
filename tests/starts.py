"""Helpers that initialize the dense reference model with the same random vectors as the library."""

import numpy as np

from tacit.frames import CountedFrame, create_local_df
from tacit.operators.model import DEFAULT_TRIAL, init_random_vectors
from tests.brute_force import DenseModel


def build_initial_vector_lookup(spark, pairs, settings):
    """Return a function that maps a side and ID to its initial vector, for every ID in ``pairs``."""
    initial_vectors = {}
    for side, ids in zip(("user", "item"), zip(*pairs)):
        ids_df = create_local_df(spark, ({"id": key} for key in set(ids)), "id bigint")
        rows = init_random_vectors(
            CountedFrame(ids_df, len(set(ids))), side, {DEFAULT_TRIAL: settings}
        ).collect()
        initial_vectors |= {(side, row.id): np.array(row.vec) for row in rows}
    return lambda side, key: initial_vectors[side, key]


def fit_dense_reference(spark, pairs, settings):
    get_initial_vector = build_initial_vector_lookup(spark, pairs, settings)
    users = {u: get_initial_vector("user", u) for u, _ in pairs}
    items = {i: get_initial_vector("item", i) for _, i in pairs}
    model = DenseModel(users, items, pairs, settings)
    model.train(settings.max_iter)
    return model
