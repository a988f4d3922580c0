"""Spark session configuration for the tests."""

# Limits small enough that a few hundred rows span multiple pages, blocks, tiles, shards, chunks and waves.
TINY_SIZING = {
    "spark.tacit.page_links": 12,
    "spark.tacit.block_links": 150,
    "spark.tacit.tile_items": 7,
    "spark.tacit.shard_users": 6,
    "spark.tacit.chunk_rows": 16,
    "spark.tacit.wave_factors": 12,
    "spark.tacit.summary_cells": 1,
    "spark.tacit.broadcast_rows": 1,
}
