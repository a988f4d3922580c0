"""Dense-matrix reference model, derived directly from the loss definition. Slow, but independent of the library."""

import math
from collections import Counter

import numpy as np

from tests.compare import read_table_rows


class DenseModel:
    """Reference model holding vectors by side and id, item weights ``c``, and the weight of each observed pair."""

    def __init__(self, users, items, pairs, settings):
        self.vectors = {"user": dict(users), "item": dict(items)}
        self.settings = settings
        self.pairs = {(u, i): 1.0 for u, i in pairs if u in users and i in items}
        popularity = {
            item: count**settings.alpha
            for item, count in Counter(i for _, i in self.pairs).items()
        }
        self.c = {
            i: (
                settings.w0 * popularity[i] / sum(popularity.values())
                if i in popularity
                else 0.0
            )
            for i in items
        }

    @classmethod
    def stored(cls, data_dir, settings):
        users, items = (
            {
                row[f"{side}_id"]: np.array(row["vec"])
                for row in read_table_rows(data_dir, f"{side}_vectors")
            }
            for side in ("user", "item")
        )
        return cls(
            users,
            items,
            extract_pairs(read_table_rows(data_dir, "rating_events")),
            settings,
        )

    def matrices(self):
        """Return the user and item factor matrices, and the dense user-item target and weight matrices."""
        users, items = self.vectors.values()
        targets = np.array(
            [[(u, i) in self.pairs for i in items] for u in users], float
        )
        weights = np.array(
            [[self.pairs.get((u, i), self.c[i]) for i in items] for u in users]
        )
        return (
            np.array(list(users.values())),
            np.array(list(items.values())),
            targets,
            weights,
        )

    def loss(self):
        users, items, targets, weights = self.matrices()
        penalty = self.settings.reg * ((users**2).sum() + (items**2).sum())
        return float((weights * (targets - users @ items.T) ** 2).sum() + penalty)

    def update(self, side, ids=None):
        users, items, targets, weights = self.matrices()
        fixed_factors, targets, weights = (
            (items, targets, weights)
            if side == "user"
            else (users, targets.T, weights.T)
        )
        reg = self.settings.reg
        for (entity_id, vector), target, weight in zip(
            list(self.vectors[side].items()), targets, weights
        ):
            if not target.any() or (ids is not None and entity_id not in ids):
                continue
            vector = vector.copy()
            if self.settings.solver == "vectorwise":
                normal_matrix = fixed_factors.T @ (
                    fixed_factors * weight[:, None]
                ) + reg * np.eye(len(vector))
                vector = np.linalg.solve(
                    normal_matrix, fixed_factors.T @ (weight * target)
                )
            else:
                for factor, column in enumerate(fixed_factors.T):
                    vector[factor] = 0.0
                    optimum = (
                        (weight * (target - fixed_factors @ vector))
                        @ column
                        / (weight @ column**2 + reg)
                    )
                    vector[factor] = min(10.0, max(-10.0, optimum))
            self.vectors[side][entity_id] = vector

    def train(self, iterations):
        """Train the model and return the loss after each iteration."""
        losses = []
        for _ in range(iterations):
            self.update("user")
            self.update("item")
            losses.append(self.loss())
        return losses

    def learn(self, events, start=None):
        """Apply pairs in arrival order as one online update, and return the updated ids by side.

        Unknown ids are initialized with ``start(side, id)``. Without ``start``, their events are ignored.
        """
        users, items = self.vectors.values()
        batch_pairs = [
            (u, i) for u, i in events if start or (u in users and i in items)
        ]
        for user, item in batch_pairs:
            if user not in users:
                users[user] = start("user", user)
            if item not in items:
                items[item] = start("item", item)
                self.c[item] = self.settings.w0 / len(items)
            self.pairs[user, item] = self.settings.w_new
        updated_ids = {
            "user": {u for u, _ in batch_pairs},
            "item": {i for _, i in batch_pairs},
        }
        for _ in range(self.settings.online_iter):
            for side, ids in updated_ids.items():
                self.update(side, ids)
        return updated_ids

    def top(self, user, k, seen_pairs=None):
        """Return ``(item, score)`` for the user's top ``k`` unseen items, ranked by rounded score."""
        users, items = self.vectors.values()
        seen_pairs = self.pairs if seen_pairs is None else seen_pairs
        scores = [
            (i, float(users[user] @ item_vector))
            for i, item_vector in items.items()
            if user in users and (user, i) not in seen_pairs
        ]
        return sorted(scores, key=lambda entry: (-round(entry[1], 9), entry[0]))[:k]

    def gains(self, events, seen_pairs=None):
        """Return the discounted gain of each event, or 0 for a miss."""
        top_items = {
            user: [item for item, _ in self.top(user, self.settings.top_k, seen_pairs)]
            for user, _ in events
        }
        return [
            1 / math.log2(top_items[u].index(i) + 2) if i in top_items[u] else 0.0
            for u, i in events
        ]

    def entries(self, ids_by_side=None):
        """Return the vectors as ``(side, id, factor, value)`` rows, optionally filtered to ``ids_by_side``."""
        return [
            (side, entity_id, factor, float(value))
            for side, vectors in self.vectors.items()
            for entity_id, vector in vectors.items()
            if ids_by_side is None or entity_id in ids_by_side[side]
            for factor, value in enumerate(vector)
        ]


def metrics(gains):
    """Return the hit count, hit rate and NDCG."""
    hits = sum(gain > 0 for gain in gains)
    return hits, hits / max(1, len(gains)), sum(gains) / max(1, len(gains))


def extract_pairs(rows):
    return [
        (row["user_id"], row["item_id"])
        for row in rows
        if None not in (row["user_id"], row["item_id"])
    ]


def read_feed_events(data_dir):
    """Return the complete live events, deduplicated by ``event_id`` and sorted in arrival order."""
    deduplicated_rows = {
        row["event_id"]: row for row in read_table_rows(data_dir, "live_events")
    }.values()
    complete_rows = [
        row
        for row in deduplicated_rows
        if None not in row.values() and not math.isnan(row["rating"])
    ]
    return sorted(complete_rows, key=lambda row: (row["received_ts"], row["event_id"]))


def read_pairs_by_day(data_dir):
    """Return the user-item pairs of the live events, grouped by arrival day in ascending order."""
    pairs_by_day = {}
    for row in read_feed_events(data_dir):
        pairs_by_day.setdefault(row["received_ts"] // 86_400, []).append(
            (row["user_id"], row["item_id"])
        )
    return pairs_by_day
