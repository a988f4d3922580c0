"""Save and load a single-trial model as the versioned tables ``users``, ``items`` and ``pairs``.

A model that receives many incremental updates is *indexed* first: its tables are bucketed by id, a second copy of
its pairs is stored as ``item_pairs``, and each version records the moments of all vectors. An update then reads only
the users and items in its events and their neighbours.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tacit.frames import spill
from tacit.operators.interactions import ITEM, PAIR_COLUMNS, ENTITY_TYPES, USER
from tacit.operators.model import DEFAULT_TRIAL, Model
from tacit.operators.moments import Moments
from tacit.operators.online import ModelMoments, ModelUpdate, compute_model_moments
from tacit.settings import Settings
from tacit.sources.versions import Version, VersionedFolder, TableWrite

PAIR_TABLES = {USER: "pairs", ITEM: "item_pairs"}


@dataclass(frozen=True)
class IndexedModel(Model):
    """A model backed by an indexed ``version``, whose id lookups use bucket pruning to read only a few files."""

    version: Version

    def vectors_near(self, side: str, ids: DataFrame) -> DataFrame:
        return _to_model_vectors(self.version.table(f"{side}s", ids), side)

    def pairs_near(self, side: str, ids: DataFrame) -> DataFrame:
        return self.version.table(PAIR_TABLES[side], ids)

    @property
    def totals(self) -> ModelMoments:
        """The precomputed moments stored in the version's metadata."""
        index_metadata = self.version.notes["index"]
        return {
            (side, DEFAULT_TRIAL): Moments(
                *index_metadata[side][:2], gram=np.array(index_metadata[side][2])
            )
            for side in ENTITY_TYPES
        }


def to_vector_tables(users: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Convert a trial's user and item vectors to their storage schemas."""
    return {
        "users": users.selectExpr("id as user_id", "vec"),
        "items": items.selectExpr("id as item_id", "vec", "c"),
    }


def build_model_metadata(model: Model) -> dict[str, Any]:
    """Build a model's version metadata. Clears ``serving``, so an updated model becomes the serving model."""
    counts = {"user_count": model.user_count, "item_count": model.item_count}
    return {
        "settings": asdict(model.settings),
        **counts,
        **dict.fromkeys(["stamp", "index", "serving", "loss"]),
    }


def save_model(
    folder: VersionedFolder,
    model: Model,
    metadata: Mapping[str, Any] | None = None,
    **extra_tables: DataFrame,
) -> Version:
    """Publish the full model and any ``extra_tables`` as the folder's next version."""
    tables = {
        **to_vector_tables(model.users, model.items),
        "pairs": model.pairs,
        **extra_tables,
    }
    return folder.publish({**build_model_metadata(model), **(metadata or {})}, **tables)


def save_indexed_model(folder: VersionedFolder, model: Model) -> Version:
    """Publish the full model in the indexed layout as the folder's next version."""
    vectors = to_vector_tables(model.users, model.items)
    tables = {
        f"{side}s": TableWrite(vectors[f"{side}s"], cluster_by=f"{side}_id")
        for side in ENTITY_TYPES
    }
    pair_count = model.pairs.count()
    tables |= {
        PAIR_TABLES[side]: TableWrite(
            model.pairs, cluster_by=f"{side}_id", total=pair_count
        )
        for side in ENTITY_TYPES
    }
    return folder.publish(
        {
            **build_model_metadata(model),
            "index": _build_index_metadata(compute_model_moments(model)),
        },
        **tables,
    )


def ensure_indexed(folder: VersionedFolder) -> Version:
    """Return the serving version, first republishing it with an index unless it is both indexed and the latest."""
    version = get_serving_version(folder)
    if version.notes.get("index") and version.number == folder.current().number:
        return version
    model = load_model(version)
    if len(version.tables["pairs"]["layers"]) > 1:
        # Indexing scans the pairs several times, so materialize them to avoid merging their layers on every scan.
        model = replace(model, pairs=spill(model.pairs))
    return save_indexed_model(folder, model)


def build_model_upserts(
    base_version: Version, update: ModelUpdate
) -> tuple[dict[str, Any], dict[str, TableWrite]]:
    """Build the metadata and upserts that turn the model saved in ``base_version`` into ``update.model``."""
    updated_vectors = to_vector_tables(update.moved[USER], update.moved[ITEM])
    metadata = build_model_metadata(update.model)
    writes = {
        f"{side}s": TableWrite(updated_vectors[f"{side}s"], key=[f"{side}_id"])
        for side in ENTITY_TYPES
    }
    writes["pairs"] = TableWrite(
        update.pairs.selectExpr(*PAIR_COLUMNS, "true as fresh"), key=PAIR_COLUMNS
    )
    if base_version.notes.get("index"):
        metadata["index"], writes["item_pairs"] = (
            _build_index_metadata(update.totals),
            writes["pairs"],
        )
    return metadata, writes


def get_serving_version(folder: VersionedFolder) -> Version:
    """Return the latest version or, if that is a candidate, the earlier version its ``serving`` metadata points to."""
    latest = folder.current()
    return (
        folder.version(serving_number)
        if (serving_number := latest.notes.get("serving"))
        else latest
    )


def load_vectors(version: Version) -> dict[str, DataFrame]:
    """Load a version's ``users`` and ``items`` tables in the schema that ``Model`` expects."""
    return {
        f"{side}s": _to_model_vectors(version.table(f"{side}s"), side)
        for side in ENTITY_TYPES
    }


def load_model(version: Version) -> Model:
    """Load the model stored in a version."""
    return Model(
        **load_vectors(version),
        pairs=version.table("pairs"),
        trials={DEFAULT_TRIAL: Settings(**version.notes["settings"])},
        user_count=version.notes["user_count"],
        item_count=version.notes["item_count"],
    )


def load_indexed_model(version: Version) -> IndexedModel:
    """Load the model stored in an indexed version."""
    return IndexedModel(**vars(load_model(version)), version=version)


def load_serving_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the serving model from ``model_dir``, regardless of which job saved it."""
    return load_model(get_serving_version(VersionedFolder(spark, model_dir)))


def _to_model_vectors(df: DataFrame, side: str) -> DataFrame:
    return df.selectExpr(
        f"{DEFAULT_TRIAL} as trial",
        f"{side}_id as id",
        "vec",
        "1D as c" if side == USER else "c",
    )


def _build_index_metadata(model_moments: ModelMoments) -> dict[str, list]:
    moments_by_side = {
        side: model_moments[side, DEFAULT_TRIAL] for side in ENTITY_TYPES
    }
    return {
        side: [moments.vectors, moments.squares, np.asarray(moments.gram).tolist()]
        for side, moments in moments_by_side.items()
    }
